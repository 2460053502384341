"""Finding benchmark questions in a corpus, re-parameterised ones included.

Texts are read as templates: numbers, names and units become typed
placeholders, case and punctuation go. Windows of ``WINDOW`` template words are
hashed and joined with those of the benchmark. A question whose numbers or
names were swapped still has the same templates; it counts as a copy only if
the swap is consistent, so that each original value stands for one new value
throughout. Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.text import id_and_text, sent_if_small
from retailstar.scratch import written

WINDOW = 8
#: Share of a question's windows that a document must have.
LEAST_SHARE = 0.5
#: Windows of an item in a row, 50 words of it, that are a copy whatever their share.
LONG_RUN = 43
#: Words of the shortest items that are looked for; fewer are ordinary phrases.
LEAST_WORDS = 4
#: Literal words that a benchmark window must have; others fit too many texts.
LEAST_LITERAL = 4
#: Most benchmark windows that are sent to every executor (16 bytes and a short value each); more are joined by shuffling.
BROADCAST_WINDOWS = 1_000_000

#: Units of measure and money that follow a number.
UNITS = ("mm cm m km in ft yd mi g kg mg lb lbs oz t l ml s sec min h hr hrs hours minutes seconds days weeks months years "
         "meters metres kilometers kilometres miles feet inches grams kilograms pounds ounces liters litres dollars euros cents percent").split()


def template_words(text: Column) -> tuple[Column, Column]:
    """The words of ``text`` as written, and the template word for each."""
    plain = F.btrim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
    typed = F.regexp_replace(plain, r"[0-9][0-9.,:/]*+", "\u0001")
    typed = F.regexp_replace(typed, rf"\u0001 (?:{'|'.join(UNITS)})(?!\p{{L}})", "\u0001 \u0002")
    typed = F.regexp_replace(typed, r"\p{Lu}(?<![\p{L}\p{M}]\p{Lu})\p{Ll}++(?!\p{L})", "\u0003")
    typed = F.regexp_replace(F.lower(typed), r"[^\p{L}\u0001-\u0003\x20]++", "")
    return F.split(plain, " "), F.split(typed, " ")


def windows(rows: DataFrame, key: str, with_values: bool = True) -> DataFrame:
    """``key``, ``at``, ``window`` (hash of the template words from there) and,
    if asked for, ``values``: what the placeholders at its first and last word
    replaced."""
    original, typed = template_words(F.col("text"))
    words = rows.select(key, original.alias("original"), typed.alias("typed"))

    def value(i: Column) -> Column:
        return F.when(F.get("typed", i).rlike("[\u0001-\u0003]"),
                      F.lower(F.regexp_replace(F.get("original", i), r"[^\p{L}\p{N}]", "")))

    def window(i: Column) -> Column:
        whole = F.xxhash64(*(F.get("typed", i + k) for k in range(WINDOW))).alias("window")
        return F.struct(whole, F.array(value(i), value(i + WINDOW - 1)).alias("values")) if with_values else F.struct(whole)

    found = F.when(F.size("typed") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("typed") - WINDOW), window))
    return words.select(key, F.posexplode(found).alias("at", "w")).select(key, "at", "w.*")


def _literal_windows(items: DataFrame) -> DataFrame:
    """Benchmark windows with enough literal words to tell a question."""
    _, typed = template_words(F.col("text"))
    words = items.select("item_id", typed.alias("typed"))
    starts = F.when(F.size("typed") >= WINDOW, F.sequence(F.lit(1), F.size("typed") - WINDOW + 1))
    literal = F.size(F.filter(F.slice("typed", F.col("i"), F.lit(WINDOW)), lambda w: ~w.rlike("[\u0001-\u0003]") & (w != "")))
    return words.select("item_id", "typed", F.posexplode(starts).alias("at", "i")).where(literal >= LEAST_LITERAL).select("item_id", "at")


def exact_leaks(rows: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id`` and ``item_id`` where a document holds all words of an item in a
    row, numbers and names included; case and punctuation don't count."""
    def words(text: Column) -> Column:
        return F.filter(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\s]++", ""), r"\s+"), lambda w: w != "")

    sought = written(items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") >= LEAST_WORDS)
                     .select("item_id", "words", F.least(F.size("words"), F.lit(WINDOW)).alias("size")), "exact-items")
    sizes = [r["size"] for r in sought.select("size").distinct().collect()]  # LEAST_WORDS to WINDOW
    if not sizes:
        return rows.select("doc_id").limit(0).withColumn("item_id", F.lit(None).cast("bigint"))
    begins = sent_if_small(sought.withColumn("window", F.xxhash64(F.slice("words", F.lit(1), F.col("size")))).withColumnRenamed("words", "item_words"),
                           BROADCAST_WINDOWS)

    def windows_of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice("words", i, F.lit(size))).alias("window")))

    found = F.flatten(F.array(*map(windows_of, sizes)))
    # The window only proposes a place; there the document must go on as the item does.
    texts = rows.select("doc_id", words(F.col("text")).alias("words")).where(F.size("words") >= LEAST_WORDS)
    return (texts.select("doc_id", "words", F.explode(found).alias("w")).join(begins, F.col("w.window") == F.col("window"))
            .where(F.slice("words", F.col("w.at"), F.size("item_words")) == F.col("item_words")).select("doc_id", "item_id").distinct())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id`` and ``item_id`` of every document that holds a benchmark item,
    with ``share`` (of the item's windows), ``values_changed`` (placeholders
    that stand for something else than in the item) and ``verbatim``.

    A document holds an item if it has half of the item's windows, or 50 words of
    it in a row. Items without a window that tells them from other templates, as
    short ones and those of numbers, are looked for by their exact words, unless
    they have fewer than :data:`LEAST_WORDS`. Null and empty texts hold nothing;
    equal items are each reported. Repeated rows of a document count once.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    items = items.where(F.col("item_id").isNotNull()).distinct()
    sought = windows(items, "item_id").join(_literal_windows(items), ["item_id", "at"]).withColumnRenamed("values", "item_values")
    sought = sought.withColumn("windows", F.count(F.lit(1)).over(Window.partitionBy("item_id"))).withColumnRenamed("at", "item_at")
    sought = written(sought, "item-windows")
    plain = items.join(sought.select("item_id").distinct(), "item_id", "left_anti")
    sought = sent_if_small(sought, BROADCAST_WINDOWS)
    rows = id_and_text(docs).where(F.col("doc_id").isNotNull())
    # Values are only compared in documents that have enough of an item's windows.
    enough = (windows(rows, "doc_id", with_values=False).join(sought, "window").groupBy("doc_id", "item_id")
              .agg(F.count(F.lit(1)).alias("n"), F.first("windows").alias("windows"))
              .where(F.col("n") >= F.least(LEAST_SHARE * F.col("windows"), F.lit(LONG_RUN))).select("doc_id").distinct())
    found = windows(rows.join(written(enough, "candidates"), "doc_id", "left_semi"), "doc_id").join(sought, "window")
    # Windows at the same distance belong to one occurrence of the item.
    found = found.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", "windows",
                         F.posexplode(F.arrays_zip("item_values", "values")).alias("end", "v"))
    found = found.select("*", F.col("v.item_values").alias("item_value"), F.col("v.values").alias("value"))
    values = found.groupBy("doc_id", "item_id", "shift", "item_value").agg(
        F.countDistinct(F.when(F.col("end") == 0, F.col("item_at"))).alias("n"), F.first("windows").alias("windows"), F.min("value").alias("low"), F.max("value").alias("high"))
    swapped = F.col("item_value").isNotNull() & ~F.col("low").eqNullSafe(F.col("item_value"))
    occurrence = values.groupBy("doc_id", "item_id", "shift").agg(
        F.sum("n").alias("n"), F.first("windows").alias("windows"), F.count(F.when(swapped, 1)).alias("changed"),
        F.count(F.when(F.col("low") != F.col("high"), 1)).alias("torn"), F.count("item_value").alias("slots"))
    # Where values were swapped, one that stands for several new ones shows that the text only looks alike.
    whole = occurrence.where((F.col("torn") == 0) | (4 * F.col("changed") <= F.col("slots"))).groupBy("doc_id", "item_id").agg(
        F.sum("n").alias("n"), F.max("n").alias("run"), F.first("windows").alias("windows"), F.min("changed").alias("values_changed"))
    share = F.least(F.lit(1.0), F.col("n") / F.col("windows"))
    whole = whole.where((share >= LEAST_SHARE) | (F.col("run") >= LONG_RUN)).select(
        "doc_id", "item_id", share.alias("share"), "values_changed", ((share == 1) & (F.col("values_changed") == 0)).alias("verbatim"))
    exact = exact_leaks(rows, plain).select("doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(0).cast("bigint").alias("values_changed"),
                                            F.lit(True).alias("verbatim"))
    return whole.unionByName(exact)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaking = benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)
