"""Personal data in texts: patterns propose, checksums confirm, context scores.

Everything is a column expression. The patterns never go back over characters
they have passed (possessive quantifiers, a start only at the beginning of a
run), so a very long run of letters or digits costs time in proportion to its
length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.text import id_and_text

#: Characters of an account number after country and check digits, by country.
_ACCOUNT = {11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
            18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG", 21: "LY PT ST",
            22: "IS TR", 23: "BI DJ FR GR IT MC MR SM", 24: "AL AZ BY CY DO GT HU LB NI PL SV", 25: "BR EG PS QA UA", 26: "JO KW MU YE",
            27: "MT SC", 28: "LC", 29: "RU"}


def _account() -> str:
    """The rest of an account number, in groups of four, as long as its country
    has it, so that a word after it is left out. Other countries' may end anywhere."""
    group = r"(?:\x20?+[A-Z0-9]{4})"
    known = [rf"(?<=(?:{codes.replace(' ', '|')})[0-9]{{2}}){group}{{{n // 4}}}" + (rf"\x20?+[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
             for n, codes in _ACCOUNT.items()]
    every = "|".join(_ACCOUNT.values()).replace(" ", "|")
    return "|".join([*known, rf"(?<!(?:{every})[0-9]{{2}}){group}{{2,7}}+(?:\x20?[A-Z0-9]{{1,3}}+)?+"])


_LOCAL = "[A-Za-z0-9._%+-]"
#: Characters before a span that are searched for context words.
CONTEXT_CHARS = 48
#: Positions are added up in groups of this many spans.
_GROUP = 256


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``always`` keeps confirmed spans whatever
    their score; others need a score of :data:`MIN_SCORE`."""

    name: str
    pattern: str
    score: float
    context: str
    always: bool = True


MIN_SCORE = 0.6
CONTEXT_BONUS = 0.3

KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write"),
    Kind("ip", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|host|server|address|from"),
    Kind("card", r"[0-9](?<![0-9][0-9])(?<![0-9][\x20-][0-9])(?:[\x20-]?+[0-9]){12,}+", 0.7,
         "card|visa|mastercard|amex|credit|debit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax|cell"),
    Kind("iban", r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?:" + _account() + ")(?![A-Za-z0-9])",
         0.7, "iban|account|bank|konto|cuenta|compte", False),
    Kind("ssn", r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.4, "ssn|social security", False),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits' Luhn sum is a multiple of ten."""
    turned = F.reverse(_digits(value))

    def worth(i: Column) -> Column:
        digit = F.substring(turned, i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return F.when(i % 2 == 0, doubled).otherwise(digit)

    places = F.sequence(F.lit(1), F.length(turned))
    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _mod97(value: Column) -> Column:
    """Whether an account number with its first four characters moved to the
    end, letters as 10 to 35, leaves 1 when divided by 97."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def fold(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), fold) == 1


def _confirmed(kind: Kind, value: Column) -> Column:
    count = F.length(_digits(value))
    if kind.name == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind.name == "card":
        return F.when(count.between(13, 19), _luhn(value)).otherwise(False)
    if kind.name == "phone":
        return count.between(9, 15)
    if kind.name == "iban":
        return _mod97(value)
    return F.lit(True)


def _placed(text: Column, pattern: str) -> Column:
    """All matches with their places: array of (start, end, value, before).

    The pieces between matches and the matches themselves are as long as the
    text up to there. Lengths are added within groups first and then over the
    groups, so thousands of matches in a text stay cheap.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(values, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)),
                        lambda v, gap: F.struct(v.alias("value"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
                                                F.length(gap).alias("gap"), F.length(v).alias("size")))
    span = "struct<start:int,end:int,value:string,before:string>"

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        placed = F.struct(start.alias("start"), (start + x["size"]).alias("end"), x["value"].alias("value"),
                          x["before"].alias("before"))
        return F.struct((start + x["size"]).alias("at"), F.concat(state["spans"], F.array(placed)).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / _GROUP).cast("int")),
                         lambda g: F.aggregate(F.slice(pieces, g * _GROUP + 1, F.lit(_GROUP)), empty, add))

    def shift(state: Column, group: Column) -> Column:
        return F.struct((state["at"] + group["at"]).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate(groups, none, shift)["starts"]
    return F.flatten(F.zip_with(groups, starts, lambda group, base: F.transform(
        group["spans"], lambda s: F.struct((s["start"] + base).alias("start"), (s["end"] + base).alias("end"),
                                           s["value"].alias("value"), s["before"].alias("before")))))


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: array of (kind, start, end, value, score),
    in code points, the end exclusive."""
    confirmed = F.filter(_placed(text, kind.pattern), lambda s: _confirmed(kind, s["value"]))
    scored = F.transform(confirmed, lambda s: F.struct(
        F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        (F.lit(kind.score) + F.when(F.lower(s["before"]).rlike(rf"\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)).alias("score")))
    if not kind.always:
        scored = F.filter(scored, lambda s: s["score"] >= MIN_SCORE)
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,score:double>>")
    return F.when(text.rlike(kind.pattern), scored).otherwise(none)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``doc_id`` and one array column of spans per kind.

    Matches of a kind do not overlap and are taken from the left. Null and
    empty texts have no spans; repeated rows are scanned each.
    """
    rows = id_and_text(docs)
    return rows.select("doc_id", *(spans_of(F.col("text"), k).alias(k.name) for k in kinds))
