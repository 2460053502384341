"""Removing passages that already stand earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document. Each window has a
minimiser: the smallest hash among the ``MINIMISER_WORDS``-word sequences in
it. Consecutive windows with the same minimiser overlap almost wholly, so they
travel together as one packed string to the bucket of that minimiser. Equal
windows have equal minimisers and therefore meet in one bucket, where they are
sorted and compared word by word.

Packed strings are made from a few megabytes of text at a time. A string that
occurs again within that text travels once: its later places are known to be
repeats at once. So a passage that a third of all documents share reaches its
bucket once for every few thousand documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.text import id_and_text

WINDOW = 20
MINIMISER_WORDS = 3
#: Characters of text from which packed strings are made at a time.
CHUNK_CHARS = 6_000_000
#: Characters of the corpus for each bucket.
BUCKET_CHARS = 4_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_PACKED = "bucket int, texts binary, sizes binary, ids binary, starts binary, repeats binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _over_windows(values: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` over every ``size`` consecutive values, by doubling.

    ``join(left, right, n)`` joins results for the ``n`` values on the left
    with those of the values after them.
    """
    done, at, power, width = None, 0, values, 1
    while True:
        if size & width:
            done = power if done is None else join(done[: len(done) - width], power[at:], at)
            at += width
        if at == size:
            return done
        power = join(power[: len(power) - width], power[width:], width)
        width *= 2


def _rolling(values: np.ndarray, size: int, factor: np.uint64) -> np.ndarray:
    """Polynomial hash of every ``size`` consecutive values."""
    return _over_windows(values, size, lambda a, b, n: a[: len(b)] + b[: len(a)] * np.uint64(pow(int(factor), n, 1 << 64)))


class _Numbers(dict):
    """Gives every new word the next number."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _runs(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Word ranges (document, start, end), joined where they overlap or touch."""
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    if not len(ids):
        return b""
    first = np.r_[True, ids[1:] != ids[:-1]]
    # Ends are compared within a document: later documents are shifted past earlier ones.
    shift = np.cumsum(first) * (int(ends.max()) + 1)
    reach = np.maximum.accumulate(ends + shift)
    opens = np.r_[True, (starts + shift)[1:] > reach[:-1]]
    closes = np.r_[np.flatnonzero(opens)[1:] - 1, len(ids) - 1]
    return np.stack([ids[opens], starts[opens], (reach - shift)[closes]]).astype(np.int64).T.tobytes()


def _pack(ids: list[int], texts: list[str], window: int, buckets: int) -> Iterator[tuple]:
    """Packed strings of one chunk, a row per bucket, and places already known to repeat."""
    order = sorted(range(len(ids)), key=ids.__getitem__)
    words: list[bytes] = []
    sizes = []
    for k in order:
        own = texts[k].encode("utf-8", "replace").split()
        words += own
        sizes.append(len(own))
    if len(words) < window:
        return
    sizes = np.array(sizes)
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    numbers = _Numbers()
    coded = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    hashes = np.fromiter(map(zlib.crc32, numbers), np.uint64, len(numbers))[coded]
    small = _mixed(_rolling(hashes, MINIMISER_WORDS, _ODD))
    least = _over_windows(small, window - MINIMISER_WORDS + 1, lambda a, b, n: np.minimum(a[: len(b)], b[: len(a)]))
    inside = owner[: len(least)] == owner[window - 1:]
    starts = np.flatnonzero(inside & np.r_[True, (least[1:] != least[:-1]) | (owner[1:len(least)] != owner[:len(least) - 1])])
    lasts = np.flatnonzero(inside & np.r_[(least[1:] != least[:-1]) | (owner[1:len(least)] != owner[:len(least) - 1]) | ~inside[1:], True])
    home = (_mixed(least[starts] * _ODD) % np.uint64(buckets)).astype(np.int64)
    doc = np.array(ids, np.int64)[order][owner[starts]]
    place = starts - begin[owner[starts]]

    seen: dict[bytes, int] = {}
    packed = [b" ".join(words[a:b]) for a, b in zip(starts.tolist(), (lasts + window).tolist())]
    first = np.fromiter((seen.setdefault(s, k) for k, s in enumerate(packed)), np.int64, len(packed))
    later = (doc != doc[first]) | (place != place[first])
    ranges = _runs(doc[later], place[later], place[later] + (lasts - starts)[later] + window)
    if ranges:
        yield int(doc[0] % buckets), None, None, None, None, ranges
    new = np.flatnonzero(first == np.arange(len(packed)))
    new = new[np.argsort(home[new], kind="stable")]
    for part in np.split(new, np.flatnonzero(np.diff(home[new])) + 1):
        if len(part):
            yield (int(home[part[0]]), zlib.compress(b" ".join([packed[k] for k in part.tolist()]), 1),
                   (lasts - starts + window)[part].astype(np.int32).tobytes(), doc[part].tobytes(),
                   place[part].astype(np.int32).tobytes(), None)


def _packed_strings(window: int, buckets: int):
    names = [c.split()[0] for c in _PACKED.split(", ")]
    types = [pa.int32()] + [pa.binary()] * 5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit():
            for row in _pack(ids, texts, window, buckets):
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        ids, texts, chars = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                texts.append(text.as_py())
                chars += len(texts[-1])
                if chars >= CHUNK_CHARS:
                    yield from emit()
                    ids, texts, chars = [], [], 0
        yield from emit()

    return run


def _repeats_in(coded: np.ndarray, valid: np.ndarray, doc: np.ndarray, place: np.ndarray, window: int, vocabulary: int):
    """Windows (positions in ``coded``) with an equal one at an earlier place."""
    seed = 1
    while True:
        drawn = np.random.default_rng(seed).integers(0, 1 << 63, vocabulary, np.uint64)
        key = _rolling(drawn[coded], window, _ODD)[valid]
        order = np.lexsort((place, doc, key))
        same = np.r_[False, key[order][1:] == key[order][:-1]]
        here, before = valid[order[same]], valid[order[np.flatnonzero(same) - 1]]
        # Equal hashes are confirmed word by word; if any pair differs, all are hashed anew.
        if all((coded[here + k] == coded[before + k]).all() for k in range(window)):
            break
        seed += 1
    group = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    head = order[group]
    later = (doc[order] != doc[head]) | (place[order] != place[head])
    return order[later]


def _count_windows(window: int):
    def run(group: pa.Table) -> pa.Table:
        known = [np.frombuffer(x, np.int64).reshape(-1, 3) for x in group.column("repeats").to_pylist() if x]
        numbers = _Numbers()
        coded, sizes, ids, starts = [], [], [], []
        for texts, size, doc, start in zip(*(group.column(c) for c in ("texts", "sizes", "ids", "starts"))):
            if texts.is_valid:
                words = zlib.decompress(texts.as_py()).split()
                coded.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                sizes.append(np.frombuffer(size.as_py(), np.int32))
                ids.append(np.frombuffer(doc.as_py(), np.int64))
                starts.append(np.frombuffer(start.as_py(), np.int32))
        if coded:
            coded, sizes, ids, starts = map(np.concatenate, (coded, sizes, ids, starts))
            begin = np.cumsum(sizes, dtype=np.int64) - sizes
            count = sizes - window + 1
            string = np.repeat(np.arange(len(sizes)), count)
            offset = np.arange(len(string)) - np.repeat(np.cumsum(count) - count, count)
            doc, place = ids[string], starts[string] + offset
            later = _repeats_in(coded, begin[string] + offset, doc, place, window, len(numbers))
            runs = _runs(doc[later], place[later], place[later] + window)
            known.append(np.frombuffer(runs, np.int64).reshape(-1, 3))
        found = np.concatenate(known or [np.empty((0, 3), np.int64)])
        return pa.table({"doc_id": found[:, 0], "start": found[:, 1].astype(np.int32), "end": found[:, 2].astype(np.int32)})

    return run


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges (``doc_id``, ``start``, ``end``; end exclusive) covered by
    windows that also start earlier in the corpus: in a document with a smaller
    id or earlier in the same one. Ranges of a document may overlap.

    Documents without an id have no place in the order and are left out; rows
    that repeat id and text are not repeats of each other.
    """
    rows = id_and_text(docs).where(F.col("doc_id").isNotNull())
    chars = rows.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, chars // BUCKET_CHARS)
    packed = rows.mapInArrow(_packed_strings(window, buckets), _PACKED)
    return packed.groupBy("bucket").applyInArrow(_count_windows(window), "doc_id bigint, start int, end int")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, total, removed = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            words = text.as_py().encode("utf-8", "replace").split()
            gone = np.zeros(len(words) + 1, np.int32)
            for run in runs.as_py() or ():
                gone[run["start"]] += 1
                gone[run["end"]] -= 1
            left = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
            kept.append(b" ".join([words[k] for k in left.tolist()] if runs.is_valid else words).decode())
            total.append(len(words))
            removed.append(len(words) - len(left))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                                          pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` with the kept words joined by
    one space, ``n_words`` before and ``n_removed``.

    Every word covered by a window that starts earlier elsewhere goes. Windows
    are judged on the input. Null and empty texts have no words.
    """
    runs = repeated_passages(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    joined = id_and_text(docs).join(runs, "doc_id", "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(_without, "doc_id bigint, text string, n_words bigint, n_removed bigint")
