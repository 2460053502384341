"""Near-duplicate documents through an LSH forest over word shingles.

A document is the set of its ``SHINGLE``-word sequences. MinHash signatures are
read in several orders, the trees of the forest. In each tree, documents that
share the first ``DEPTH`` values form a region. A crowded region is cut deeper,
by the values that follow and then by the whole signature, until its parts are
small; a link to the region's most typical documents holds the parts together.
Within a part, each document meets the ones with the longest agreement with it,
enough to connect the part and no more. Every proposed pair is then confirmed on
the full sets. Documents with equal sets are one from the start.

That connects most groups with few comparisons. In regions whose documents are
not all connected by then, every pair that is still apart is compared, so the
members of a large family that are only just alike enough find each other too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators.components import components
from retailstar.llm.text import id_and_text
from retailstar.scratch import written

SHINGLE = 5
#: Usual limit for a link, in percent of all shingles of the two documents.
PERCENT = 85
#: Values of each order of the signature, and values that make a region.
VALUES, DEPTH = 6, 3
#: Chance at most that a pair at the limit shares no region.
MISSED = 2e-5
#: Most documents that are compared with each other at once.
PART = 200
#: Central documents of a part that all others in it are compared with.
CENTRES = 3
#: Typical documents that each member of a crowded region is compared with, per tree.
LEADERS = 2
#: Crowded regions are dealt into blocks of about this many documents; all blocks meet.
BLOCK = 500
#: Chance at most that a pair at the limit is taken for too different by its signatures.
MISJUDGED = 5e-6

_STEP = np.uint64(0x9E3779B97F4A7C15)


def trees_for(percent: int) -> int:
    """Orders of the signature, the trees, that pairs at the limit need to meet."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** DEPTH))


def least_agreement(percent: int) -> int:
    """Equal signature values below which a pair is not worth confirming."""
    values, share, chance = trees_for(percent) * VALUES, percent / 100, 0.0
    for k in range(values + 1):
        chance += math.comb(values, k) * share ** k * (1 - share) ** (values - k)
        if chance > MISJUDGED:
            return k
    return values


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def shingles(text: str, known: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles. ``known`` keeps word hashes."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    for word in set(words).difference(known):
        known[word] = xxhash.xxh3_64_intdigest(word)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = _mixed(total * _STEP + hashes[k:len(hashes) - size + 1 + k])
    return np.unique(total)


_SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, regions array<bigint>, sketch binary"


def _sketches(trees: int):
    draw = np.random.default_rng(20)
    factors = draw.integers(0, 1 << 63, trees * VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = draw.integers(0, 1 << 63, trees * VALUES, np.uint64)
    names = [c.split()[0] for c in _SKETCH.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            size, both, regions, sketches = [], [], [], []
            for text in batch.column(1):
                if len(known) > 500_000:
                    known = {}
                own = shingles(text.as_py(), known)
                size.append(len(own))
                both.append((_mixed(own).sum(), _mixed(own ^ _STEP).sum()) if len(own) else (0, 0))
                least = np.array([(own * f + s).min() for f, s in zip(factors, shifts)] if len(own) else [0] * len(factors), np.uint64)
                region = np.arange(trees, dtype=np.uint64)
                for k in range(DEPTH):
                    region = _mixed(region * _STEP + least.reshape(trees, VALUES)[:, k])
                regions.append(region.view(np.int64))
                sketches.append((_mixed(least) >> np.uint64(56)).astype(np.uint8).tobytes())
            sets = np.array(both, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(sets[:, 0]), pa.array(sets[:, 1]),
                                              pa.array(regions, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], names)

    return run


def _connecting(ids: np.ndarray, sketches: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """Pairs that connect the documents of a part by their best agreements.

    From one document on, always the outside document that agrees best with one
    inside. As that one may turn out too different, each document also meets the
    most central ones, such as the original of many edited copies.
    """
    best, partner = (sketches == sketches[0]).sum(axis=1), np.zeros(len(ids), int)
    total = best.copy()
    best[0] = -1
    pairs = []
    for _ in range(len(ids) - 1):
        k = int(best.argmax())
        if best[k] >= enough:
            pairs.append((ids[partner[k]], ids[k]))
        agree = (sketches == sketches[k]).sum(axis=1)
        total += agree
        closer = (agree > best) & (best >= 0)
        best, partner = np.where(closer, agree, best), np.where(closer, k, partner)
        best[k] = -1
    for k in np.argsort(-total, kind="stable")[:CENTRES * (len(ids) > 2)]:
        near = (sketches == sketches[k]).sum(axis=1) >= enough
        near[k] = False
        pairs += [(ids[k], other) for other in ids[near]]
    return pairs


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Tables that end with a part, and where their parts begin and end.
    Expects rows sorted by part; a part may run on into the next batch."""
    rest = []
    for batch in batches:
        part = batch.column("part").to_numpy()
        if not len(part):
            continue
        last = int(np.searchsorted(part, part[-1]))
        if rest and (last or rest[-1].column("part")[-1].as_py() != part[0]):
            # What was open ends in this batch, at the latest where its last part begins.
            yield _with_parts(pa.Table.from_batches([*rest, batch.slice(0, last)]))
            rest = []
        elif last:
            yield _with_parts(pa.Table.from_batches([batch.slice(0, last)]))
        rest.append(batch.slice(last))
    if rest:
        yield _with_parts(pa.Table.from_batches(rest))


def _with_parts(table: pa.Table) -> tuple[pa.Table, list[tuple[int, int]]]:
    part = table.column("part").to_numpy()
    begin = np.r_[0, np.flatnonzero(part[1:] != part[:-1]) + 1, len(part)].tolist()
    return table, list(zip(begin[:-1], begin[1:]))


def _bytes_of(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(table), -1)


def _pairs_in_parts(enough: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, parts in _whole_parts(batches):
            ids, sketches, found = table.column("doc_id").to_numpy(), _bytes_of(table), []
            for a, b in parts:
                # Splitting by signature leaves parts of about PART; a run of equal signatures may exceed it.
                for at in range(a, b - 1, PART):
                    found += _connecting(ids[max(a, at - 1):min(b, at + PART)], sketches[max(a, at - 1):min(b, at + PART)], enough)
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1)), pa.array(pairs.max(axis=1))], ["a", "b"])

    return run


def forest(sets: DataFrame) -> DataFrame:
    """A row for each document and each region that it shares with others."""
    rows = sets.select("doc_id", "sketch", "regions", F.posexplode("regions").alias("tree", "region"))
    crowded = rows.groupBy("region").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    return rows.join(crowded, "region")


def candidates(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of documents that the forest puts next to each other,
    enough to connect most groups."""
    # Parts of crowded regions: by the values after the region's, then by the whole signature.
    below = F.xxhash64("region", F.substring("sketch", F.col("tree") * VALUES + DEPTH + 1, F.lit(VALUES - DEPTH)))
    crowds = rows.where(F.col("size") > PART).withColumn("deeper", below)
    sizes = crowds.groupBy("deeper").agg(F.count(F.lit(1)).alias("count"))
    split = F.when(F.col("count") > PART, F.xxhash64("deeper", F.pmod(F.xxhash64("sketch"), F.ceil(2 * F.col("count") / PART))))
    parts = rows.where(F.col("size") <= PART).select(F.col("region").alias("part"), "doc_id", "sketch").unionByName(
        crowds.join(sizes, "deeper").select(F.coalesce(split, F.col("deeper")).alias("part"), "doc_id", "sketch"))
    near = (parts.repartition("part").sortWithinPartitions("part", "sketch", "doc_id")
            .mapInArrow(_pairs_in_parts(least_agreement(percent)), "a bigint, b bigint"))

    # Typical of a crowded region: documents that are in large parts of crowded regions in most trees.
    typical = crowds.join(sizes, "deeper").groupBy("doc_id").agg(F.sum("count").alias("weight"))
    ranked = crowds.select("region", "tree", "doc_id").join(typical, "doc_id")
    leaders = ranked.groupBy("region").agg(*(
        F.max_by("doc_id", F.struct("weight", F.xxhash64("doc_id", "tree", F.lit(k)))).alias(f"leader{k}") for k in range(LEADERS)))
    far = crowds.select("region", "doc_id").join(leaders, "region").select(
        "doc_id", F.explode(F.array(*(f"leader{k}" for k in range(LEADERS)))).alias("leader")).where("doc_id <> leader")
    return near.unionByName(far.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))).distinct()


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("text_a"), batch.column("text_b")):
                if len(known) > 500_000:
                    known = {}
                x, y = shingles(a.as_py(), known), shingles(b.as_py(), known)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _still_apart(enough: int):
    """Documents of each part that may be alike but are in different components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, parts in _whole_parts(batches):
            sketches, component, tree = _bytes_of(table), table.column("component").to_numpy(), table.column("tree").to_numpy()
            regions = table.column("regions").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
            open_ = np.zeros(len(table), bool)
            for a, b in parts:
                for k in range(a, b - 1):
                    other = k + 1 + np.flatnonzero(component[k + 1:b] != component[k])
                    other = other[(sketches[other] == sketches[k]).sum(axis=1) >= enough]
                    # A pair that shares several regions is compared in the first.
                    other = other[(regions[other] == regions[k]).argmax(axis=1) == tree[k]]
                    open_[other] = True
                    open_[k] |= len(other) > 0
            for batch in table.select(["part", "doc_id", "component"]).filter(pa.array(open_)).to_batches():
                yield batch

    return run


def links_between(sets: list[np.ndarray], component: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the components of all sets that are alike, found by comparing every two."""
    kinds, place = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(x) for x in sets])
    begin = np.r_[0, sizes.cumsum()]
    held, now, links = np.zeros(len(kinds), np.int32), component.copy(), []
    for k in range(len(sets) - 1):
        own = place[begin[k]:begin[k + 1]]
        held[own] = 1
        both = np.add.reduceat(held[place[begin[k + 1]:]], begin[k + 1:-1] - begin[k + 1])
        held[own] = 0
        alike = now[k + 1:][100 * both >= percent * (sizes[k + 1:] + sizes[k] - both)]
        for other in set(alike.tolist()) - {int(now[k])}:
            links.append((int(now[k]), other))
            now[now == other] = now[k]
    return links


def _links_in_parts(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for table, parts in _whole_parts(batches):
            component, text, found = table.column("component").to_numpy(), table.column("text"), []
            for a, b in parts:
                if len(known) > 500_000:
                    known = {}
                sets = [shingles(t.as_py(), known) for t in text[a:b]]
                full = np.array([len(x) > 0 for x in sets])  # an id may also have a row without text
                found += links_between([x for x in sets if len(x)], component[a:b][full], percent) if full.any() else []
            links = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return run


def texts_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` of the documents in ``ids``, so that no other text travels to be compared."""
    return written(rows.join(written(ids.distinct(), "sought"), "doc_id", "left_semi"), "texts")


def remaining_links(rows: DataFrame, trees: DataFrame, linked: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between components of ``linked`` with documents that
    share a region and are alike. No pair of a region is left out: a crowded one
    is dealt into blocks, and every two blocks meet in a part of their own."""
    members = trees.join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    apart = members.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("region")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id", "region"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda k: (k != own) | (blocks == 1))
    parts = members.join(apart, "region").withColumn("other", F.explode(others)).select(
        F.xxhash64("region", F.least(own, "other"), F.greatest(own, "other")).alias("part"), "doc_id", "component", "tree", "regions", "sketch")
    still = written(parts.repartition("part").sortWithinPartitions("part")
                    .mapInArrow(_still_apart(least_agreement(percent)), "part bigint, doc_id bigint, component bigint"), "apart")
    return (still.join(texts_of(rows, still.select("doc_id")), "doc_id").select("part", "component", "text").repartition("part").sortWithinPartitions("part")
            .mapInArrow(_links_in_parts(percent), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
smallest id that links lead to, its own included) and ``kept``. Documents are
    linked if 100 * shared shingles >= ``percent`` * all shingles of the two.

    Letters A-Z count as lower case. A text with fewer words than a shingle is
    one shingle; null and empty texts have none and are linked with nothing, nor
    are rows without an id. Rows that repeat id and text are marked alike.
    """
    rows = id_and_text(docs)
    sketched = written(rows.mapInArrow(_sketches(trees_for(percent)), _SKETCH), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    sets = written(sketched.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
                   .groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.first("regions").alias("regions"), F.first("sketch").alias("sketch")), "sets")
    trees = written(forest(sets), "forest")
    pairs = written(candidates(trees, percent), "pairs")
    texts = texts_of(rows, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    links = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
             .select("a", "b", "text_a", "text_b").mapInArrow(_confirmed(percent), "a bigint, b bigint"))
    linked = components(written(links, "links"))
    wider = components(written(remaining_links(rows, trees, linked, percent), "links")).select(F.col("id").alias("part_of"), F.col("component").alias("whole"))
    group = sets.join(linked, sets["doc_id"] == linked["id"], "left").select(*same, F.coalesce("component", "doc_id").alias("first"))
    group = group.join(wider, F.col("first") == F.col("part_of"), "left").select(*same, F.coalesce("whole", "first").alias("component_id"))
    found = sketched.select("doc_id", *same).join(group, same, "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id."""
    dropped = near_duplicates(docs, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
