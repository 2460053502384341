"""Repeated passages against a brute-force version."""

import random
import re

import pytest

from retailstar.llm.substring import drop_repeated_passages


def brute(docs, window):
    first, kept = {}, {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    for i in sorted(words):
        for s in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][s:s + window]), (i, s))
    for i, own in words.items():
        gone = set()
        for s in range(len(own) - window + 1):
            if first[tuple(own[s:s + window])] < (i, s):
                gone.update(range(s, s + window))
        kept[i] = (" ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))
    return kept


@pytest.mark.parametrize("window", [5, 20])
def test_same_as_brute_force(spark, window):
    draw = random.Random(window)
    passages = [" ".join(draw.choice("abcdefgh") + str(draw.randrange(40)) for _ in range(60)) for _ in range(12)]
    docs = [(k, " \t".join(draw.choice(passages)[draw.randrange(90):][:draw.randrange(260)] for _ in range(4)))
            for k in draw.sample(range(10 ** 6), 150)]
    docs += [(-5, None), (-4, ""), (-3, "la " * 3000), (-2, "la " * 50), (-1, "é ü " * 30)]
    rows = drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), window).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in rows} == brute(docs, window)


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "y"), (None, text, "z")], "doc_id long, text string, runs string")
    assert [r.n_removed for r in drop_repeated_passages(docs).collect()] == [0, 0, 0]
    assert drop_repeated_passages(docs.limit(0)).count() == 0
