"""Toxic documents by two class-conditional Kneser-Ney models.

One model is learned from toxic documents and one from ordinary ones. Each knows
word pairs, words and the beginnings of words. A discount is taken from every
count, and what it frees goes to expressions in proportion to the next shorter one
(pair, word, beginning) and to counts that both models share. A pair is counted by
its documents, a word by the different words it follows, so copies of a document
add little. An expression that no class has more often than the discount tells as
much as the next shorter one; that lets rare forms of a toxic word count.

A document is judged by its length-normalised log-likelihood ratio, the mean over
its words, plus the mean of its two most telling words, since a few toxic words in
a long text hardly move the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.text import id_and_text, labelled_sample

#: Most labelled documents of each class that the models are fitted on.
PER_CLASS = 3000
#: Taken from each count. One or two toxic documents more prove little in a sample with few of them.
DISCOUNT = 3
#: Code points of a word's beginning.
BEGINNING = 5
#: A document is toxic if its score reaches this.
TOXIC = 0.7
#: How fast the score changes with the ratio.
SLOPE = 4.0
CLASSES = ("toxic", "plain")
_STRIP = " .,!?;:|*&%$#\"'()[]{}<>-_=+/\\~^`"


def words_of(text: str) -> list[str]:
    return [w.strip(_STRIP) for w in text.lower().split()]


def pair_hash(before: str, word: str) -> int:
    """What Spark's xxhash64 gives for the two words, unsigned."""
    return xxhash.xxh64_intdigest(word.encode("utf-8", "replace"), xxhash.xxh64_intdigest(before.encode("utf-8", "replace"), 42))


@dataclass
class Ratios:
    """What the two models say of each word and of each pair, as log ratios, and
    how a document's ratio becomes a score. Pairs are kept as sorted hashes."""

    beginnings: dict[str, float] = field(default_factory=dict)
    words: dict[str, float] = field(default_factory=dict)
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    of_pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.float32))
    cut: float = 3.0

    def ratio(self, text: str) -> float:
        words = words_of(text)
        if not words:
            return 0.0
        seen = np.array([self.words[w] if w in self.words else self.beginnings.get(w[:BEGINNING], 0.0) for w in words])
        if len(self.pairs) and len(words) > 1:
            keys = np.array([pair_hash(v, w) for v, w in zip(words, words[1:])], np.uint64).view(np.int64)
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            seen[1:] = np.where(self.pairs[at] == keys, self.of_pairs[at], seen[1:])
        return float(seen.mean() + np.sort(seen)[-2:].mean())

    def score(self, text: str) -> float:
        """From 0 to 1; :data:`TOXIC` at a ratio of ``cut``."""
        return float(1 / (1 + (1 - TOXIC) / TOXIC * np.exp(-SLOPE * (self.ratio(text) - self.cut))))


def best_cut(ratios: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """The ratio that puts most documents on their right side, in the middle of
    the gap between the two sides."""
    if toxic.all() or not toxic.any():
        return default
    order = np.argsort(ratios)
    ratios, toxic = ratios[order], toxic[order]
    gain = np.cumsum(np.where(toxic, -1, 1))
    k = int(gain.argmax())
    return float(ratios[k:k + 2].mean())


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            words = words_of(text.as_py())
            pairs = sorted(set(zip(["", *words], words)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([v for v, _ in pairs], pa.string()), pa.array([w for _, w in pairs], pa.string()),
                 pa.array([int(label == 1)] * len(pairs), pa.int64()), pa.array([int(label == 0)] * len(pairs), pa.int64())],
                ["before", "word", "toxic", "plain"])


def _smoothed(counts: DataFrame, shorter: DataFrame | None = None, key: str = "") -> DataFrame | None:
    """Add ``p_toxic`` and ``p_plain``, the expressions' probabilities in each class.
    ``counts`` has their counts ``toxic`` and ``plain``, ``shorter`` the probabilities
    of the next shorter expressions, found by ``key``. None if a class has no counts."""
    all_of = counts.agg(*(F.sum(c).alias(c) for c in CLASSES), *(F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"free_{c}") for c in CLASSES)).first()
    if not all_of["toxic"] or not all_of["plain"]:
        return None
    both = F.col("toxic") + F.col("plain")
    if shorter is None:
        share = {c: both / (all_of["toxic"] + all_of["plain"]) for c in CLASSES}
    else:
        within = counts.groupBy(key).agg(F.sum(both).alias("within"))
        counts = counts.join(within, key).join(shorter.select(key, *(F.col(f"p_{c}").alias(f"shorter_{c}") for c in CLASSES)), key)
        share = {c: F.col(f"shorter_{c}") * both / F.col("within") for c in CLASSES}
    return counts.withColumns({f"p_{c}": (F.greatest(F.col(c) - DISCOUNT, F.lit(0)) + all_of[f"free_{c}"] * share[c]) / all_of[c] for c in CLASSES})


def _telling(smoothed: DataFrame, expression: Column) -> pa.Table:
    """``expression`` and ``ratio`` of those that a class has more often than the discount."""
    return smoothed.where(F.greatest(*CLASSES) > DISCOUNT).select(
        expression.alias("expression"), F.log(F.col("p_toxic") / F.col("p_plain")).cast("float").alias("ratio")).toArrow()


def fit(docs: DataFrame, labels: DataFrame, held: Column, per_class: int = PER_CLASS) -> Ratios:
    """Learn from at most ``per_class`` labelled documents of each class that
    are not ``held`` out. Without documents of both classes every text gets the
    same low score."""
    sample = labelled_sample(docs, labels, "toxic", held, per_class).persist()
    # A fifth of the sample is not learned from; it shows where to draw the line.
    tuning = F.crc32("text") % 5 == 0
    pairs = (sample.where(~tuning).mapInArrow(_pairs, "before string, word string, toxic bigint, plain bigint")
             .groupBy("before", "word").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain")).persist())
    try:
        words = pairs.groupBy("word").agg(*(F.count(F.when(F.col(c) > 0, 1)).alias(c) for c in CLASSES))
        words = words.withColumn("beginning", F.left("word", F.lit(BEGINNING)))
        beginnings = _smoothed(words.groupBy("beginning").agg(*(F.sum(c).alias(c) for c in CLASSES)))
        if beginnings is None:
            return Ratios()
        smooth_words = _smoothed(words, beginnings, "beginning")
        known = [dict(zip(t["expression"].to_pylist(), t["ratio"].to_pylist())) for t in (
            _telling(beginnings, F.col("beginning")), _telling(smooth_words, F.col("word")))]
        of_pairs = _telling(_smoothed(pairs, smooth_words, "word"), F.xxhash64("before", "word")).sort_by("expression")
        ratios = Ratios(*known, of_pairs["expression"].to_numpy(), of_pairs["ratio"].to_numpy())

        sent = docs.sparkSession.sparkContext.broadcast(ratios)

        def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ratio = [sent.value.ratio(t.as_py()) for t in batch.column(0)]
                yield pa.RecordBatch.from_arrays([pa.array(ratio, pa.float64()), batch.column(1)], ["ratio", "label"])

        known = sample.where(tuning).mapInArrow(judged, "ratio double, label int").toPandas()
        ratios.cut = best_cut(known.ratio.to_numpy(), known.label.to_numpy() == 1, ratios.cut)
        return ratios
    finally:
        pairs.unpersist()
        sample.unpersist()


def score_toxicity(docs: DataFrame, model: Ratios) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every document. Null and empty
    texts say nothing and get the low score of a text without telling words."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([sent.value.score(t.as_py()) for t in batch.column(1)], pa.float64())],
                                             ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, score double")
