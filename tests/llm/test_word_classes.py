"""Classes of all words, not only of frequent ones, and the scores that follow from them."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailstar.llm import brown
from tests.llm.test_operators import frame


@pytest.fixture(scope="module")
def sentences():
    # A made-up language: things follow "the", doings follow "they", and each has far more words than are frequent.
    draw = random.Random(5)
    things, doings = ([f"{kind}{draw.randrange(10**6)}" for _ in range(1500)] for kind in ("a", "b"))
    return [" ".join(f"the {draw.choice(things)} they {draw.choice(doings)}" for _ in range(40)) for _ in range(400)]


def neighbours_of(spark, texts):
    rows = frame(spark, texts, 0).select("doc_id", "text")
    words = Counter(w for t in texts for w in brown.tokens_of(t))
    frequent = {w: k for k, (w, _) in enumerate(sorted(words.items(), key=lambda x: (-x[1], x[0]))[:brown.FREQUENT])}
    counted = rows.repartition(5).mapInArrow(brown._count_neighbours(frequent), brown._NEIGHBOURS)
    return frequent, counted.repartition(3, "word").mapInArrow(brown._merge_neighbours(frequent), brown._NEIGHBOURS)


def test_neighbours_equal_a_plain_count(spark, sentences):
    texts = [*sentences[:30], "", " ", "the the the"]
    frequent, rows = neighbours_of(spark, texts)
    expected = Counter()
    for text in texts:
        tokens = brown.tokens_of(text)
        expected.update((w, brown.unit_of(v, frequent)) for v, w in zip([brown.END, *tokens], tokens))
    found = {(bytes(r.word), int(u)): int(n) for r in rows.collect()
             for u, n in zip(np.frombuffer(r.before, np.int16), np.frombuffer(r.counts, np.int64))}
    assert found == dict(expected)


def test_words_outside_the_frequent_ones_find_their_class(spark, sentences):
    frequent, rows = neighbours_of(spark, sentences)
    rows = rows.persist()
    model = brown.fit(rows, frequent)
    classes = {bytes(r.word): r["class"] for r in rows.mapInArrow(brown._classified(model), "word binary, n bigint, class int").collect()}
    rows.unpersist()
    rare = [w for w in classes if w not in frequent and w[:1] in b"ab" and w != brown.END]
    assert len(rare) > 1500
    assert not {classes[w] for w in rare if w[:1] == b"a"} & {classes[w] for w in rare if w[:1] == b"b"}


def test_chances_of_all_words_sum_to_at_most_one(spark, sentences):
    # One held-out text for each known word, all after the same word: their chances are shares of one whole.
    words = sorted({w for t in sentences for w in t.split()})
    texts = [*sentences, "the", *(f"the {w}" for w in words)]
    scores = {r.doc_id: r for r in brown.score_texts(frame(spark, texts, 0), F.col("doc_id") >= 400).collect()}
    # "the w" and its end, against "the" alone: what is left is w after "the", times the end after w.
    held = [scores[k] for k in range(401, len(texts))]
    assert all(r.score < 0 for r in held)
    assert sum(10 ** r.score for r in held) <= 1
    things = [r.score for r, w in zip(held, words) if w[0] == "a"]
    doings = [r.score for r, w in zip(held, words) if w[0] == "b"]
    assert np.mean(things) > np.mean(doings) + 0.5


def test_held_out_text_is_likelier_than_by_frequency(spark, sentences):
    rows = brown.score_texts(frame(spark, sentences, 0), F.col("doc_id") % 5 == 0).where("doc_id % 5 = 0").collect()
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    # Half of the tokens tell which kind of word follows, the other half is certain by the word before.
    assert gain > 0.75 * math.log10(2)
