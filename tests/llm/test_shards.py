"""Shards hold equal numbers of rows and the mixture of the whole."""

from collections import Counter

from retailstar.llm.shards import assign_shards, write_shards

SOURCES = ["web"] * 500 + ["books"] * 90 + ["code"] * 37 + ["", None, "rare"]


def documents(spark):
    rows = [(k, s, f"text {k}", "x") for k, s in enumerate(SOURCES)] + [(3, "web", "text 3", "x"), (3, "web", "text 3", "x"), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, shard string")  # shard: a name that the operator uses itself


def test_sizes_slots_and_mixture(spark):
    rows = assign_shards(documents(spark), 8).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in documents(spark).collect())
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    for source, total in Counter(r.source for r in rows).items():
        for shard in sizes:
            assert abs(sum(r.source == source and r.shard == shard for r in rows) - total / 8) < 3


def test_seed_decides_the_order(spark):
    docs = documents(spark).dropDuplicates(["doc_id"])

    def order(seed):
        return {r.doc_id: (r.shard, r.slot) for r in assign_shards(docs, 4, seed=seed).collect()}

    assert order(1) == order(1) != order(2)


def test_few_rows(spark):
    assert assign_shards(documents(spark).limit(0)).count() == 0
    assert sorted(r.slot for r in assign_shards(documents(spark).limit(3)).collect()) == [0, 0, 0]


def test_written_shards(spark, scratch_dir):
    write_shards(documents(spark), f"{scratch_dir}/shards", 3)
    rows = spark.read.parquet(f"{scratch_dir}/shards").collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in documents(spark).collect())
    assert {r.shard for r in rows} == {0, 1, 2}
