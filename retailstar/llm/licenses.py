"""Recognising licence texts by the digest of their canonical form.

Case, punctuation, copyright lines and equivalent spellings do not matter; what
is left is hashed and joined with the digests of known licences. A document is
compared as a whole, and by its lines and paragraphs, since many carry a notice.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.text import id_and_text, sent_if_small

#: Most known licences that are sent to every executor.
BROADCAST_LICENSES = 100_000

#: Spellings that licence texts use for the same word.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement",
             "merchantibility": "merchantability", "favour": "favor", "organisation": "organization", "https": "http"}


#: A line that names who holds the copyright: a mark, or the word or (c) with a
#: year, mark or placeholder. Licence texts have other lines that begin with either.
COPYRIGHT_LINE = (r"(?m)^(?:(?!\(c\))[^\p{L}\n©])*+(?:©|all rights reserved\.?$|(?:copyright\b|\(c\))"
                  r"(?=[^\n]*?(?:\b[12][0-9]{3}\b|©|(?<=copyright )\(c\)|[<\[{]|\byyyy\b)))[^\n]*+$")


def canonical(text: Column) -> Column:
    """``text`` without copyright lines, case, punctuation and spelling variants."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    text = F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}]++", " "))
    same = text
    for variant, usual in SPELLINGS.items():
        same = F.regexp_replace(same, rf"\b{variant}\b", usual)
    return F.when(text.rlike("|".join(SPELLINGS)), same).otherwise(text)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of the licences and notices that come with this
    package. What follows the terms of a licence, how to apply it, is often left
    out; such a licence is known with and without. A file's name may go on after
    an @ where a licence has several wordings."""
    folder = Path(__file__).parent / "licenses"
    notices = (folder / "notices.tsv").read_text(encoding="utf-8").splitlines()
    texts = [(f.stem.split("@")[0], f.read_text(encoding="utf-8")) for f in sorted(folder.glob("*.txt"))]
    end = "END OF TERMS AND CONDITIONS"
    for name, text in [x for x in texts if end in x[1]]:
        terms = text.split(end)[0]
        texts += [(name, terms), (name, terms + end)]
    return spark.createDataFrame([*texts, *(tuple(line.split("\t")) for line in notices)], "license string, text string")


def license_texts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256`` of its canonical text,
    ``license`` if the whole text is a known one, and ``notices``, the licences
    whose text stands in it as a line or a paragraph.

    ``known`` has ``license`` and ``text``. Null and empty texts match nothing.
    Rows without an id get no notices, as lines are brought together by id.
    """
    rows = id_and_text(docs)
    digests = (known.select("license", canonical(F.col("text")).alias("text")).where("text <> ''")
               .groupBy(F.sha2("text", 256).alias("text_sha256")).agg(F.min("license").alias("license")))
    digests = sent_if_small(digests, BROADCAST_LICENSES)
    # Comment signs alone on a line also end a paragraph. One of a single line is found as a line.
    paragraphs = F.filter(F.split("text", r"\n[^\p{L}\p{N}\n]*+\n"), lambda p: p.contains("\n"))
    lines = rows.select("doc_id", F.explode(F.concat(F.split("text", "\n"), paragraphs)).alias("line"))
    notices = (lines.select("doc_id", F.sha2(canonical(F.col("line")), 256).alias("text_sha256")).join(digests, "text_sha256")
               .groupBy("doc_id").agg(F.sort_array(F.collect_set("license")).alias("notices")))
    whole = rows.select("doc_id", F.sha2(canonical(F.col("text")), 256).alias("text_sha256")).join(digests, "text_sha256", "left")
    return whole.join(notices, "doc_id", "left").select("doc_id", "text_sha256", "license", "notices")
