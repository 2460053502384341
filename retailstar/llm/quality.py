"""Document quality by the votes of its nearest labelled neighbours.

A text is described by the shapes of its characters: how often each sequence
of three character kinds occurs, and how many of its words, word pairs and
neighbours repeat. Latent-semantic analysis of a bounded sample of labelled
documents reduces that to a short vector. The labelled vectors are sent to
every executor; each document is compared with all of them, a block of
documents at a time, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.text import id_and_text, labelled_sample

#: Most labelled documents of each class that the model is fitted on.
PER_CLASS = 1500
DIMENSIONS = 48
NEIGHBOURS = 30
#: Similarities are raised to this power before voting, so near neighbours count most.
SHARPNESS = 8
#: Documents that are compared at a time.
BLOCK = 256
#: A document is good if its score reaches this.
GOOD = 0.3

#: Kinds of characters; bytes of other letters than a-z count as lower case, the rest as the last kind.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\v\f\r", "\n", ".", ",", "!?", "|",
         "*&%$#@^~<>{}[]\\=+_/", "'\"-:;()"]
_KIND = np.full(256, len(KINDS))
_KIND[128:] = 0
for _k, _characters in enumerate(KINDS):
    _KIND[list(_characters.encode())] = _k
_N = len(KINDS) + 1


def shapes(texts: list[str]) -> np.ndarray:
    """A row for each text: frequencies of character-kind triples and of repetition."""
    rows = np.zeros((len(texts), _N ** 3 + 3), np.float32)
    for row, text in zip(rows, texts):
        raw = text.encode("utf-8", "replace")
        kinds = _KIND[np.frombuffer(raw, np.uint8)]
        row[:_N ** 3] = np.bincount(kinds[:-2] * _N * _N + kinds[1:-1] * _N + kinds[2:], minlength=_N ** 3)
        words = raw.split()
        if len(words) > 1:
            row[_N ** 3:] = (len(words) - len(set(words)), len(words) - 1 - len(set(zip(words, words[1:]))),
                             sum(map(bytes.__eq__, words, words[1:])))
        row /= max(1, len(raw))
    return rows


@dataclass
class Neighbours:
    """Labelled vectors and how to bring a text among them."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Neighbours:
        weights = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 0.3
        weighted = np.sqrt(rows) * weights
        _, axes = np.linalg.eigh(weighted.T @ weighted)
        model = cls(weights, axes[:, ::-1][:, :DIMENSIONS].astype(np.float32), np.empty(0), labels.astype(np.float32))
        model.vectors = model.place(rows)
        return model

    def place(self, rows: np.ndarray) -> np.ndarray:
        placed = (np.sqrt(rows) * self.weights) @ self.axes
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str]) -> np.ndarray:
        """Share of the neighbours' votes for label 1. Labelled texts that are
        equally similar vote together, so their order does not matter. A text that
        resembles none, as an empty one, scores 0; without labels all score one half."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similarity = self.place(shapes(texts)) @ self.vectors.T
        count = min(NEIGHBOURS, len(self.labels))
        last = np.maximum(np.partition(similarity, -count, axis=1)[:, -count, None], 1e-3)
        text, neighbour = np.nonzero(similarity >= last)
        votes = similarity[text, neighbour].astype(float) ** SHARPNESS
        good, every = (np.bincount(text, v, len(texts)) for v in (votes * self.labels[neighbour], votes))
        return good / np.maximum(every, 1e-300)


def fit(docs: DataFrame, labels: DataFrame, held: Column, per_class: int = PER_CLASS) -> Neighbours:
    """Learn from at most ``per_class`` labelled documents of each class that are not ``held`` out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array([shapes([text.as_py()]).tobytes()]), pa.array([label], pa.int32())],
                                                 ["shapes", "label"])

    found = labelled_sample(docs, labels, "quality", held, per_class).mapInArrow(run, "shapes binary, label int").collect()
    found.sort(key=lambda r: (r["label"], bytes(r["shapes"])))
    rows = np.array([np.frombuffer(r["shapes"], np.float32) for r in found], np.float32).reshape(-1, _N ** 3 + 3)
    return Neighbours.fit(rows, np.array([r["label"] for r in found]))


def score_quality(docs: DataFrame, model: Neighbours) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every document.

    Null and empty texts have nothing that could be good and score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sent.value.score(part.column(1).to_pylist()), pa.float64())],
                                                 ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, score double")


def keep_good(docs: DataFrame, labels: DataFrame, held: Column) -> DataFrame:
    """``docs`` without the documents that score below :data:`GOOD`."""
    bad = score_quality(docs, fit(docs, labels, held)).where(F.col("score") < GOOD).select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)
