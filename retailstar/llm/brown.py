"""Scoring texts with a class-based (Brown) bigram model of the corpus itself.

Every word belongs to a class. The chance of a word is the chance of its class
after the word before, times the word's share of its class, mixed with the
word's plain frequency. Exchange clustering finds the classes: words move to
the class where the training text becomes most likely.

It works in two steps. First the most frequent words, and all others grouped by
how they end, are exchanged one after another; this sorts what a word can
follow into a fixed number of contexts. Then every word of the corpus moves by
itself, round after round, to the class whose words follow the same contexts.
Such a round can run in parallel: tasks only need the small table of classes
and contexts, and rounds go on as long as they make the training text clearly
more likely. A rare word leans on the words that end like it, an unseen one relies on them.

Counts cover every training document. The vocabulary grows with the corpus and
is never sent whole to anyone: documents are scored in blocks, and each block
gets the counts and classes of its own words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.text import id_and_text
from retailstar.scratch import written

#: Most frequent words that tell contexts apart on their own, groups of endings for all other words, and contexts.
FREQUENT, ENDINGS, CONTEXTS = 767, 256, 64
UNITS = FREQUENT + ENDINGS
#: Rounds of exchange for the contexts at most; it ends sooner when none moves.
ROUNDS = 12
#: Classes of words.
CLASSES = 256
#: The exchange of all words ends when a round adds less than this to the log10 probability of a token.
LEAST_GAIN = 0.002
#: Occurrences that the words with the same ending count for in the choice of a word's class.
ENDING_WEIGHT = 2.0
#: Weight of the class model against plain word frequency.
CLASS_WEIGHT = 0.9
#: Characters of text that are scored together.
BLOCK_CHARS = 8_000_000
#: Distinct words that a task counts before it passes them on, and tokens or neighbours.
COUNTED, HELD = 400_000, 4_000_000
#: The token after the last word of every text. No word is empty.
END = b""


def tokens_of(text: str) -> list[bytes]:
    """Words with A-Z in lower case, then the end."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


def unit_of(word: bytes, frequent: dict[bytes, int]) -> int:
    """What a word moves with: itself, or the words that end like it."""
    own = frequent.get(word)
    return FREQUENT + zlib.crc32(word[-3:]) % ENDINGS if own is None else own


def exchange(pairs: np.ndarray, classes: int = CONTEXTS, rounds: int = ROUNDS) -> np.ndarray:
    """Classes for units from how often each follows each other.

    Starts from the units in order of frequency, dealt out in turn, and moves
    each to the class that makes the pairs most likely until none moves.
    """
    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    pairs = pairs.astype(float)
    size = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-size, kind="stable")
    own = np.empty(len(pairs), int)
    own[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[own]
    between = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for u in order[size[order] > 0].tolist():
            after, before, itself, a = pairs[u] @ member, pairs[:, u] @ member, pairs[u, u], own[u]
            after[a] -= itself
            before[a] -= itself
            rest = between.copy()
            rest[a] -= after
            rest[:, a] -= before
            rest[a, a] -= itself
            # Putting the unit into class b changes row b, column b and their crossing.
            row, column = gain(rest + after).sum(axis=1) - gain(rest).sum(axis=1), gain(rest.T + before).sum(axis=1) - gain(rest.T).sum(axis=1)
            here, b = rest.diagonal(), np.arange(classes)
            crossing = gain(here + after[b] + before[b] + itself) - gain(here + after[b]) - gain(here + before[b]) + gain(here)
            left, right = rest.sum(axis=1), rest.sum(axis=0)
            cost = gain(left + after.sum() + itself) - gain(left) + gain(right + before.sum() + itself) - gain(right)
            # Totals also grow where the others' pairs with the unit are counted.
            score = row + column + crossing - cost
            best = int(score.argmax())
            if score[best] <= score[a] + 1e-6:
                best = a
            moved += best != a
            rest[best] += after
            rest[:, best] += before
            rest[best, best] += itself
            member[u, a], member[u, best], own[u], between = 0, 1, best, rest
        if not moved:
            break
    return own


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(1):
            counts.update(tokens_of(text.as_py()))
            if len(counts) > COUNTED:
                yield batch_of(counts)
                counts = Counter()
    yield batch_of(counts)


class _Places(dict):
    """A number for every word, given out on first sight, and what the word moves with."""

    def __init__(self, frequent: dict[bytes, int]):
        super().__init__()
        self.frequent, self.units = frequent, []

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self.units)
        self.units.append(unit_of(word, self.frequent))
        return place


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, in order, with the sum of its counts."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][:len(codes)])
    return codes[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


_NEIGHBOURS = "word binary, unit int, before binary, counts binary"


def _neighbour_rows(places: _Places, codes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per word the units seen before it and how often, from sorted codes of word and unit."""
    words, units = list(places), np.array(places.units, np.int32)
    ends = np.searchsorted(codes, np.arange(1, len(words) + 1) * UNITS)
    before, counts = (codes % UNITS).astype(np.int16), counts.astype(np.int64)
    for start in range(0, len(words), 20_000):
        stop = min(start + 20_000, len(words))
        offsets = np.r_[ends[start - 1] if start else 0, ends[start:stop]]
        low, high = offsets[0], offsets[-1]

        def packed(values: np.ndarray) -> pa.Array:
            at = ((offsets - low) * values.itemsize).astype(np.int32)
            return pa.Array.from_buffers(pa.binary(), stop - start, [None, pa.py_buffer(at), pa.py_buffer(values[low:high].copy())])

        yield pa.RecordBatch.from_arrays([pa.array(words[start:stop], pa.binary()), pa.array(units[start:stop]), packed(before), packed(counts)],
                                         ["word", "unit", "before", "counts"])


def _count_neighbours(frequent: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, texts, held = _Places(frequent), [], 0

        def passed_on() -> Iterator[pa.RecordBatch]:
            own = np.concatenate(texts)
            # Every text closes with the end, which so stands before the next one.
            codes, counts = np.unique(own * UNITS + np.array(places.units)[np.roll(own, 1)], return_counts=True)
            return _neighbour_rows(places, codes, counts)

        for batch in batches:
            for text in batch.column(1):
                tokens = tokens_of(text.as_py())
                texts.append(np.fromiter(map(places.__getitem__, tokens), np.int64, len(tokens)))
                held += len(tokens)
                if held > HELD or len(places) > COUNTED:
                    yield from passed_on()
                    places, texts, held = _Places(frequent), [], 0
        if texts:
            yield from passed_on()

    return run


def _unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers packed in a binary column, and their bytes per row."""
    if not len(column):
        return np.empty(0, kind), np.empty(0, np.int64)
    _, offsets, data = column.cast(pa.binary()).buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]].view(kind), np.diff(at)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, unit before and count of every neighbour in a batch."""
    before, size = _unpacked(batch.column(2), np.int16)
    return np.repeat(np.arange(len(size)), size // 2), before, _unpacked(batch.column(3), np.int64)[0]


def _merge_neighbours(frequent: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _Places(frequent)
        codes, counts, more, held = np.empty(0, np.int64), np.empty(0, np.int64), [], 0
        for batch in batches:
            row, before, n = _flat(batch)
            own = np.fromiter(map(places.__getitem__, batch.column(0).to_pylist()), np.int64, batch.num_rows)
            more.append((own[row] * UNITS + before, n))
            held += len(n)
            if held > HELD:
                codes, counts = _summed(*(np.concatenate(c) for c in zip((codes, counts), *more)))
                more, held = [], 0
        codes, counts = _summed(*(np.concatenate(c) for c in zip((codes, counts), *more)))
        yield from _neighbour_rows(places, codes, counts)

    return run


def _cells(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    flat = table.ravel()
    found = np.flatnonzero(flat)
    for part in np.array_split(found, len(found) // 100_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(flat[part].astype(np.int64), pa.int64())], ["cell", "n"])


def _table(cells: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum of the tasks' tables. It has one size for any corpus."""
    summed = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(shape[0] * shape[1])
    table[summed["cell"].to_numpy(int)] = summed["n"].to_numpy(float)
    return table.reshape(shape)


def _unit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = np.zeros(UNITS * UNITS, np.int64)
    for batch in batches:
        row, before, n = _flat(batch)
        np.add.at(pairs, before.astype(np.int64) * UNITS + batch.column(1).to_numpy()[row], n)
    yield from _cells(pairs)


@dataclass
class ClassModel:
    """What is known of contexts and classes; its size does not depend on the corpus."""

    frequent: dict[bytes, int]
    #: The context that a word of each unit makes for the next word.
    context: np.ndarray
    #: How often, as shares, the words of each unit follow each context.
    habits: np.ndarray
    #: How well each context fits each class; none yet before the first round.
    fits: np.ndarray | None
    #: Training tokens of each class after each context, with the classes that ``fits`` gives.
    after: np.ndarray

    def __post_init__(self) -> None:
        if self.fits is not None:
            self._by_ending = (ENDING_WEIGHT * self.habits @ self.fits).astype(np.float32)
            # A word seen once has one of few unit and context pairs, so its class is looked up.
            self._once = np.stack([(self._by_ending + fit).argmax(axis=1) for fit in self.fits.astype(np.float32)], axis=1)

    def classes(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The class that fits each word of a batch best, of equal ones the first;
        and row, context before and count of the words' neighbours."""
        row, before, n = _flat(batch)
        units, context = batch.column(1).to_numpy(), self.context[before]
        if self.fits is None:
            # Words start with those of their unit's context, dealt into equal parts.
            parts = CLASSES // CONTEXTS
            own = self.context[units] * parts + np.fromiter(map(zlib.crc32, batch.column(0).to_pylist()), np.int64, len(units)) % parts
            return own, row, context, n
        own = np.empty(len(units), np.int64)
        own[row] = self._once[units[row], context]
        often = np.bincount(row, n, len(units)) > 1
        place, picked = np.cumsum(often) - 1, often[row]
        follows = np.bincount(place[row[picked]] * CONTEXTS + context[picked], n[picked], int(often.sum()) * CONTEXTS)
        fit = follows.reshape(-1, CONTEXTS).astype(np.float32) @ self.fits.astype(np.float32)
        own[often] = (fit + self._by_ending[units[often]]).argmax(axis=1)
        return own, row, context, n

    def gained(self) -> float:
        """What classes after contexts add to the log10 probability of a training token."""
        share = self.after / max(self.after.sum(), 1)
        alone = share.sum(axis=1, keepdims=True) * share.sum(axis=0)
        seen = share > 0
        return float((share[seen] * np.log10(share[seen] / alone[seen])).sum())


def _moved(model: ClassModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after = np.zeros(CONTEXTS * CLASSES)
        for batch in batches:
            own, row, context, n = model.classes(batch)
            after += np.bincount(context * CLASSES + own[row], n, len(after))
        yield from _cells(after)

    return run


def fit(neighbours: DataFrame, frequent: dict[bytes, int]) -> ClassModel:
    """Learn contexts and classes from the neighbours of every word."""
    pairs = _table(neighbours.mapInArrow(_unit_pairs, "cell int, n bigint"), (UNITS, UNITS))
    context = exchange(pairs)
    habits = pairs.T @ np.eye(CONTEXTS)[context]
    model = ClassModel(frequent, context, habits / np.maximum(habits.sum(axis=1, keepdims=True), 1), None, np.zeros((CONTEXTS, CLASSES)))
    best = None
    while True:
        after = _table(neighbours.mapInArrow(_moved(model), "cell int, n bigint"), (CONTEXTS, CLASSES))
        model = replace(model, after=after)
        gain = model.gained() - best.gained() if best else np.inf
        if gain > 0:
            best = model
        if gain < LEAST_GAIN:
            return best
        smooth = after + 0.1
        model = replace(model, fits=np.log10(smooth / smooth.sum(axis=0)))


def _classified(model: ClassModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, row, _, n = model.classes(batch)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.bincount(row, n, len(own)).astype(np.int64)), pa.array(own.astype(np.int32))],
                                             ["word", "n", "class"])

    return run


_SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def _score_block(model: ClassModel, kinds: int):
    inside = model.after.sum(axis=0)
    total = inside.sum()
    follow = (model.after + 0.1) / (model.after + 0.1).sum(axis=1, keepdims=True)

    def run(docs: pa.Table, vocabulary: pa.Table) -> pa.Table:
        places = _Places(model.frequent)
        for word in vocabulary.column("word").to_pylist():
            places[word]
        texts = []
        for text in docs.column("text"):
            tokens = tokens_of(text.as_py())
            texts.append(np.fromiter(map(places.__getitem__, tokens), np.int64, len(tokens)))
        unseen = np.zeros(len(places) - len(vocabulary), np.int64)
        count = np.r_[vocabulary.column("n").to_numpy(), unseen].astype(float)
        own = np.r_[vocabulary.column("class").to_numpy(), unseen]
        # An unseen word has a context by its ending, so it still tells what follows.
        context = model.context[places.units]
        plain = (count + 1) / (total + kinds + 1)
        share = CLASS_WEIGHT * count / np.maximum(inside[own], 1)

        token, lengths = np.concatenate(texts), np.fromiter(map(len, texts), np.int64, len(texts))
        mixed = plain[token]
        if total:
            # Every text closes with the end, which so stands before the next one.
            mixed = follow[context[np.roll(token, 1)], own[token]] * share[token] + (1 - CLASS_WEIGHT) * mixed
        starts = np.cumsum(lengths) - lengths
        columns = [lengths, np.add.reduceat((count > 0)[token].astype(np.int64), starts),
                   np.add.reduceat(np.log10(plain)[token], starts), np.add.reduceat(np.log10(mixed), starts)]
        return pa.table([docs.column("doc_id"), *map(pa.array, columns)], [c.split()[0] for c in _SCORES.split(", ")])

    return run


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[int, set[bytes]] = {}
    for batch in batches:
        for text, block in zip(batch.column("text"), batch.column("block").to_pylist()):
            seen.setdefault(block, set()).update(tokens_of(text.as_py()))
    for block, words in seen.items():
        yield pa.RecordBatch.from_arrays([pa.array([block] * len(words), pa.int32()), pa.array(list(words), pa.binary())], ["block", "word"])


def score_texts(docs: DataFrame, held: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` from word frequencies alone and
    ``score`` of the class model, both log10 probabilities of the whole text.

    The model learns from all documents that are not ``held`` out. Null and
    empty texts consist of the end alone. Without training documents every
    score is 0, as nothing is known of any word.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs)
    training = rows.where(~held)
    chars = rows.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    blocks = int(max(int(spark.conf.get("spark.sql.shuffle.partitions")), chars // BLOCK_CHARS))

    top = (training.mapInArrow(_count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(FREQUENT).collect())
    frequent = {bytes(r["word"]): k for k, r in enumerate(top)}
    counted = training.mapInArrow(_count_neighbours(frequent), _NEIGHBOURS).repartition(blocks, "word")
    neighbours = written(counted.mapInArrow(_merge_neighbours(frequent), _NEIGHBOURS), "word-neighbours")
    model = fit(neighbours, frequent)
    vocabulary = neighbours.mapInArrow(_classified(model), "word binary, n bigint, class int")

    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int")
    dealt = rows.withColumn("block", block).repartition(blocks, "block")
    known = dealt.mapInArrow(_distinct_words, "block int, word binary").join(vocabulary, "word").select("block", "word", "n", "class")
    scored = dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_score_block(model, neighbours.count()), _SCORES)
    tokens = int(model.after.sum())
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
