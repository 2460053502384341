"""Byte-pair encoding of whole texts: propose quickly, verify, merge the rest.

For every distinct word the longest known tokens are taken from the left.
That proposal is the true encoding exactly if every adjacent pair of tokens is
compatible, that is, if merging by rank would never have joined characters
across their border. All pairs are tested at once; only words with an
incompatible pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from retailstar.llm.text import id_and_text

#: How byte-level vocabularies split a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of text that are encoded together.
CHUNK_CHARS = 2_000_000
#: Distinct words that a Python process remembers before it starts afresh.
REMEMBERED = 600_000
#: Bytes from which a word is merged with a heap.
LONG_WORD = 300
#: Bytes up to which words are merged many at a time.
WIDE = 24
#: Finds white space other than single spaces and newlines between words.
IRREGULAR = re.compile(r"\s\s|[^\S \n]|^\s|\s\Z").search


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder for one vocabulary file (JSON of the tokenizers library)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        vocabulary = {k: v for k, v in spec["model"]["vocab"].items() if k not in self.special}
        as_bytes = {k: bytes(letters[c] for c in k) for k in vocabulary}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for name, token in vocabulary.items():
            self.bytes_of[token] = as_bytes[name]
        for name, token in self.special.items():
            self.bytes_of[token] = name.encode()

        # rank: when a token is made by merging (-1: a single byte); left, right: what it is made of
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair, made = (vocabulary[a], vocabulary[b]), vocabulary[a + b]
            self.merges[pair] = (rank, made)
            self.rank[made], self.left[made], self.right[made] = rank, *pair
        self.size = size
        codes = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(codes)
        self.codes, self.ranks = codes[order], np.array([r for r, _ in self.merges.values()], np.int64)[order]

        # A token may be proposed only if merging its own bytes gives the token back.
        made = np.flatnonzero(self.rank >= 0)
        whole = dict(zip(made.tolist(), self.compatible(self.left[made], self.right[made], self.rank[made]).tolist()))
        self.tokens: dict[bytes, int] = {}
        for token in sorted(vocabulary.values(), key=self.rank.__getitem__):
            word = self.bytes_of[token]
            if self.rank[token] < 0 and len(word) == 1 or whole.get(token) and all(
                    self.tokens.get(self.bytes_of[part]) == part for part in (self.left[token], self.right[token])):
                self.tokens[word] = token
        self.proposer = ahocorasick.Automaton()
        for word, token in self.tokens.items():
            self.proposer.add_word(word.decode("latin-1"), (len(word), token))
        self.proposer.make_automaton()
        self.single = [self.tokens[bytes([b])] for b in range(256)]
        self.joins = {a * size + b: rank * size + made for (a, b), (rank, made) in self.merges.items()}
        self.made = np.array(list(self.joins.values()), np.int64)[order]
        self.split = regex.compile(WORDS).findall
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.forget()

    def forget(self) -> None:
        """Start the memory of encoded chunks anew, with the special tokens only.

        A chunk is remembered under its text without the one space before it,
        or behind a newline if it has no space before it.
        """
        self.known = {"\n" + name: k for k, name in enumerate(self.special)}
        self.flat = np.array(list(self.special.values()), np.int32)
        self.begin = np.arange(len(self.special) + 1)

    def compatible(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether each ``a`` stays apart from the ``b`` after it.

        Goes back in time from the finished tokens, undoing the latest merge
        on either side of the border. A merge across the border would have
        come first if its rank is below that of the merge undone last; on equal
        ranks the one further left comes first.
        """
        a, b = a.astype(np.int64), b.astype(np.int64)
        result = np.ones(len(a), bool)
        limit = np.full(len(a), len(self.merges), np.int64) if limit is None else limit.copy()
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            code = x * self.size + y
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            crossed = (self.codes[at] == code) & (self.ranks[at] < limit[open_])
            result[open_[crossed]] = False
            undo_left = self.rank[x] > self.rank[y]
            limit[open_] = np.where(undo_left, self.rank[x], self.rank[y] + 1)
            a[open_] = np.where(undo_left, self.right[x], x)
            b[open_] = np.where(undo_left, y, self.left[y])
            open_ = open_[~crossed & ((self.rank[x] >= 0) | (self.rank[y] >= 0))]
        return result

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest known token, again and again from the left: the tokens
        of all words in a row, and the word that each belongs to."""
        ends, tokens = [], []
        # The words stand one after another, with a character between them that no token has.
        for end, (_, token) in self.proposer.iter_long("\u0100".join([w.decode("latin-1") for w in words])):
            ends.append(end)
            tokens.append(token)
        borders = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        return np.array(tokens, np.int64), np.searchsorted(borders, ends, side="right")

    def _joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank and result of joining each pair as one number, as in ``joins``."""
        code = a * self.size + b
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where((self.codes[at] == code) & (b >= 0), self.made[at], self.size * self.size)

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """:meth:`merge` for many words: in each step every word joins its pair
        of lowest rank. Words stand in the rows of a table, shifted as they shrink."""
        result = [self.merge(w) if len(w) > WIDE else [] for w in words]
        row = np.flatnonzero([1 < len(w) <= WIDE for w in words])
        if not len(row):
            return result
        width = max(len(words[k]) for k in row.tolist())
        raw = np.frombuffer(b"".join([words[k].ljust(width, b"\0") for k in row.tolist()]), np.uint8).reshape(-1, width)
        size = np.array([len(words[k]) for k in row.tolist()])
        part = np.where(np.arange(width) < size[:, None], np.array(self.single)[raw], -1)
        ranks = self._joined(part[:, :-1], part[:, 1:])
        column = np.arange(width)
        while len(row):
            k = ranks.argmin(axis=1)
            low = ranks[np.arange(len(row)), k]
            done = low == self.size * self.size
            for word, own in zip(row[done].tolist(), part[done].tolist()):
                result[word] = own[:own.index(-1)] if own[-1] < 0 else own
            row, part, ranks, k, low = row[~done], part[~done], ranks[~done], k[~done, None], low[~done]
            here = np.arange(len(row))
            part = np.take_along_axis(np.pad(part, ((0, 0), (0, 1)), constant_values=-1), column + (column > k), 1)
            ranks = np.take_along_axis(np.pad(ranks, ((0, 0), (0, 1)), constant_values=self.size * self.size),
                                       column[:-1] + (column[:-1] >= k), 1)
            k = k[:, 0]
            part[here, k] = low % self.size
            for left in (np.maximum(k - 1, 0), np.minimum(k, width - 2)):
                ranks[here, left] = self._joined(part[here, left], part[here, left + 1])
        return result

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: always the lowest rank, the leftmost of equal ones."""
        if len(word) > LONG_WORD:
            return self._merge_long(word)
        joins, size, never = self.joins.get, self.size, self.size * self.size
        part = [self.single[b] for b in word]
        ranks = [joins(a * size + b, never) for a, b in zip(part, part[1:])]
        while ranks and (low := min(ranks)) < never:
            k = ranks.index(low)
            part[k] = low % size
            del part[k + 1], ranks[k]
            if k:
                ranks[k - 1] = joins(part[k - 1] * size + part[k], never)
            if k < len(ranks):
                ranks[k] = joins(part[k] * size + part[k + 1], never)
        return part

    def _merge_long(self, word: bytes) -> list[int]:
        """As :meth:`merge`, with a heap of pairs and links between neighbours,
        so that the time stays nearly in proportion to the length."""
        joins, size = self.joins, self.size
        part = [self.single[b] for b in word]
        before, after = list(range(-1, len(part) - 1)), list(range(1, len(part) + 1))
        waiting = [(joins[pair], k, pair) for k, (a, b) in enumerate(zip(part, part[1:])) if (pair := a * size + b) in joins]
        heapq.heapify(waiting)
        while waiting:
            join, k, pair = heapq.heappop(waiting)
            n = after[k]
            if n >= len(part) or part[k] * size + part[n] != pair:
                continue
            part[k], part[n], after[k] = join % size, -1, after[n]
            if after[k] < len(part):
                before[after[k]] = k
            for left in (before[k], k):
                right = after[left] if left >= 0 else len(part)
                if right < len(part) and (pair := part[left] * size + part[right]) in joins:
                    heapq.heappush(waiting, (joins[pair], left, pair))
        return [t for t in part if t >= 0]

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        if not words:
            return []
        flat, owner = self.propose(words)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        pairs, which = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        apart = self.compatible(pairs // self.size, pairs % self.size)[which]
        stop = np.searchsorted(owner, np.arange(len(words)), side="right").tolist()
        tokens = flat.tolist()
        proposed = [tokens[a:b] for a, b in zip([0, *stop], stop)]
        failed = np.unique(owner[inside[~apart]]).tolist()
        for k, exact in zip(failed, self.merge_all([words[k] for k in failed])):
            proposed[k] = exact
        return proposed

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks, each distinct word once, and remember their tokens."""
        numbers: dict[str, int] = {}
        words = [[numbers.setdefault(w, len(numbers)) for w in self.split(c[1:] if c[0] == "\n" else " " + c)] for c in chunks]
        encoded = self._encode_words([w.encode("utf-8", "replace") for w in numbers])
        tokens = [encoded[own[0]] if len(own) == 1 else [t for k in own for t in encoded[k]] for own in words]
        size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(tokens), np.int32, size.sum())])
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(size)])

    def _chunks(self, text: str) -> list[str]:
        """Cut a text where words cannot reach across: before a lone space and
        around a lone newline. Texts with other white space are cut into words."""
        if not text:
            return []
        if IRREGULAR(text) or any(name in text for name in self.special):
            pieces = []
            for part in self.parts(text) if self.parts else [text]:
                pieces += [part] if part in self.special else self.split(part)
            return [p[1:] if p[0] == " " and not p.isspace() else "\n" + p for p in pieces]
        chunks: list[str] = []
        for line in text.split("\n"):
            own = line.split(" ")
            own[0] = "\n" + own[0]
            chunks += own
            chunks.append("\n\n")
        chunks.pop()
        return chunks

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's ids begin."""
        if len(self.known) > REMEMBERED:
            self.forget()
        known, chunks, ends = self.known, [], [0]
        for text in texts:
            chunks += self._chunks(text)
            ends.append(len(chunks))
        if new := [c for c in dict.fromkeys(chunks) if c not in known]:
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self._learn(new)
        places = np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks))
        size = (self.begin[1:] - self.begin[:-1])[places]
        stop = np.cumsum(size)
        index = np.arange(stop[-1] if len(stop) else 0) + np.repeat(self.begin[places] - (stop - size), size)
        return self.flat[index], np.r_[0, stop][ends]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(content: str) -> BytePairs:
    """The vocabulary with its tables, built once in each Python process."""
    return BytePairs(content)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _content(docs: DataFrame, path: str | None):
    """The vocabulary file, read once and sent to every executor (a few MB whatever the corpus)."""
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text.

    ``vocabulary`` is the path of a byte-level vocabulary. Null and empty texts
    have no ids. Special tokens that a text spells out get their own id.
    """
    content = _content(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(content.value)
        for batch in batches:
            texts, first, chars = batch.column(1), 0, 0
            group: list[str] = []
            for k in range(len(texts)):
                group.append(texts[k].as_py())
                chars += len(group[-1])
                if chars >= CHUNK_CHARS or k == len(texts) - 1:
                    flat, begin = bpe.encode(group)
                    ids = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(flat, pa.int32()))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(group)), ids], ["doc_id", "ids"])
                    first, chars, group = k + 1, 0, []

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, the text that the ids stand for. Null ids give an empty text."""
    content = _content(encoded, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(content.value)
        for batch in batches:
            texts = [bpe.decode(ids.values.to_pylist() if ids.is_valid else []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")
