"""Hard negatives against scores of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from retailstar.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, part string"  # part: a name that the operator uses itself


def expected(rows, anchors, positives=5, count=10):
    vectors = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows}
    found = set()
    for a in anchors:
        scores = sorted((-sum(x * y for x, y in zip(vectors[a][0], v)), i) for i, (v, _) in vectors.items() if i != a and len(v) == len(vectors[a][0]))
        for p, i in [s for s in scores if vectors[s[1]][1] == vectors[a][1]][:positives]:
            fit = [(s, k) for s, k in scores if vectors[k][1] != vectors[a][1] and 30 * -p <= 100 * -s <= 90 * -p]
            found |= {(a, i, rank, k, -p, -s) for rank, (s, k) in enumerate(fit[:count], 1)}
    return found


@pytest.mark.parametrize("size", [1.0, 60000.0])  # the larger one needs whole numbers beyond 53 bits
def test_every_anchor(spark, monkeypatch, size):
    draw = random.Random(4)
    rows = [(k, [draw.choice([-0.5, 0.25, 0.1, 1.0]) * size for _ in range(20)], draw.randrange(3), "x") for k in range(300)]
    rows += [(k, rows[7][1], k % 2, "x") for k in range(300, 340)]  # ties
    rows += [(400, [size], 1, "x"), (410, [size] * 2, 1, "x"), (411, [size] * 2, 1, "x"), (412, [size, 0.0], 2, "x")]
    odd = [(500, None, 1, "x"), (510, [], 1, "x"), (520, [None] * 20, 1, "x"), (530, [float("nan")] * 20, 1, "x"),
           (540, [float("inf")] * 20, 1, "x"), (550, [0.5] * 20, None, "x"), (None, [0.5] * 20, 1, "x")]
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    vectors = spark.createDataFrame([*rows, *odd, rows[10], rows[10]], SCHEMA)
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) > 100
    assert set(map(tuple, found)) == expected(rows, [r[0] for r in rows if r[0] % 10 == 0])


def test_nothing_to_find(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(none, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, [1.0], 1, "x")], SCHEMA)
    assert negatives.hard_negatives(alone, F.col("vec_id") > 5).count() == 0
