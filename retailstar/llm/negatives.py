"""Hard negatives for training embeddings: rows of another label that are
nearly as similar to an anchor as its positives are.

Similarities are inner products of vectors rounded down to integers, so scores
are exact and ties are real. Blocks of anchors meet blocks of rows, both of
bounded size. Within a block the vectors are stored by dimension. For each
anchor the dimensions are read in the order of its own largest components;
the least and greatest value of every unread dimension bound what a row can
still gain, and rows that can no longer matter leave the scan. What remains
after the last dimension has exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.scratch import written

#: Vectors are multiplied by this and rounded down.
SCALE = 256
#: Components of this size or more would let scores overflow 64 bits.
LARGEST = 2.0 ** 20
#: Most rows and most anchors of a block, on average.
BLOCK_ROWS, BLOCK_ANCHORS = 32_768, 8_192
#: Dimensions read between two looks at the bounds.
STEP = 16


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the integer vector of the rows that take part:
    those with an id, a label and a filled vector of finite components below
    :data:`LARGEST`."""
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)) & ~F.isnan(x))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & sound)
            .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector")))


class Block:
    """Rows of one block, stored by dimension."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("vec_id", "ascending"), ("label", "ascending")])
        ids = table["vec_id"].to_numpy()
        first = np.ones(len(ids), bool)
        first[1:] = ids[1:] != ids[:-1]
        table = table.filter(pa.array(first))
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        vectors = table["vector"].combine_chunks()
        self.columns = np.ascontiguousarray(vectors.flatten().to_numpy().reshape(len(self.ids), -1).T.astype(np.float64))
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)
        self.largest = np.maximum(-self.least, self.greatest)

    def scan(self, anchor: np.ndarray, live: np.ndarray, possible: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Positions, among ``live``, and exact scores of the rows that ``possible(low, high)`` leaves
        to the end, given the bounds of their scores."""
        exact = np.float64 if np.abs(anchor) @ self.largest < 2 ** 53 else np.int64
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.least, anchor * self.greatest], axis=0)[:, order]
        score = np.zeros(len(live), exact)
        for at in range(0, len(order), STEP):
            part = order[at:at + STEP]
            columns = self.columns[part] if len(live) == len(self.ids) else self.columns[np.ix_(part, live)]
            score += anchor[part].astype(exact) @ columns.astype(exact, copy=False)
            rest = ends[:, at + STEP:].sum(axis=1).astype(exact)
            keep = possible(score + rest[0], score + rest[1])
            if not keep.all():
                live, score = live[keep], score[keep]
        return live, score.astype(np.int64)


def _best(block: Block, at: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` first of the given rows: by score downwards, then by id."""
    return np.lexsort((block.ids[at], -score))[:count]


def _positives(count: int) -> Callable:
    def find(block: Block, anchor: dict) -> Iterator[tuple]:
        def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            if len(low) <= count:
                return np.ones(len(low), bool)
            return high >= np.partition(low, -count)[-count]

        same = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["vec_id"]))
        at, score = block.scan(np.array(anchor["vector"], np.float64), same, possible)
        for k in _best(block, at, score, count):
            yield anchor["vec_id"], int(score[k]), int(block.ids[at[k]]), int(score[k])
    return find


def _negatives(count: int, least: int, most: int) -> Callable:
    def find(block: Block, anchor: dict) -> Iterator[tuple]:
        windows = [(s, -(-least * s // 100), most * s // 100) for s in anchor["scores"]]
        windows = [w for w in windows if w[1] <= w[2]]

        def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            keep = np.zeros(len(low), bool)
            for _, floor, ceiling in windows:
                sure = low[(low >= floor) & (high <= ceiling)]
                bar = max(floor, np.partition(sure, -count)[-count]) if len(sure) > count else floor
                keep |= (high >= bar) & (low <= ceiling)
            return keep

        if windows:
            at, score = block.scan(np.array(anchor["vector"], np.float64), np.flatnonzero(block.labels != anchor["label"]), possible)
            for positive, floor, ceiling in windows:
                inside = np.flatnonzero((score >= floor) & (score <= ceiling))
                for k in inside[_best(block, at[inside], score[inside], count)]:
                    yield anchor["vec_id"], positive, int(block.ids[at[k]]), int(score[k])
    return find


def _search(rows: DataFrame, anchors: DataFrame, find: Callable) -> DataFrame:
    """What ``find(block, anchor)`` yields for every anchor in every block of rows: an anchor's id, the score
    that the find belongs to, the found row's id and score. ``rows`` have a column ``part``, ``anchors`` a ``turn``."""

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            block = Block(left)
            found = [f for anchor in right.to_pylist() for f in find(block, anchor)]
        columns = list(zip(*found)) or [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "of", "found_id", "score"])

    keys = ["width", "part", "turn"]
    return (rows.groupBy(*keys).cogroup(anchors.groupBy(*keys))
            .applyInArrow(meet, "anchor_id long, of long, found_id long, score long"))


def _first(found: DataFrame, by: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90) -> DataFrame:
    """For each row that ``anchors`` selects: its ``positives`` most similar rows
    of the same label, and for each of those the ``negatives`` most similar rows
    of other labels that score between ``least`` and ``most`` percent of it.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Equal scores are ordered by id.
    Rows that :func:`usable_vectors` leaves out take no part. Vectors of
    different lengths never meet. Of rows that repeat an id in a block, the one
    with the smallest label counts. An empty table gives no rows.
    """
    rows = written(usable_vectors(vectors).withColumn("width", F.size("vector")), "vectors")
    chosen = written(rows.where(F.coalesce(anchors, F.lit(False))).dropDuplicates(["vec_id"]), "anchors")
    at_once = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(-(-rows.count() // BLOCK_ROWS), 2 * at_once)
    turns = -(-chosen.count() // BLOCK_ANCHORS) or 1
    part, turn = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (parts, turns))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    blocks = rows.select("*", part.alias("part"), every(turns).alias("turn"))
    asked = chosen.withColumn("turn", turn)
    near = written(_first(_search(blocks, asked.select("*", every(parts).alias("part")), _positives(positives)), ["anchor_id"], positives)
                   .select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    far = _search(blocks, asked.join(scores, "vec_id").select("*", every(parts).alias("part")), _negatives(negatives, least, most))
    far = _first(far, ["anchor_id", "of"], negatives).select("anchor_id", F.col("of").alias("positive_score"), "rank",
                                                             F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id",
                                                                  "positive_score", "negative_score")
