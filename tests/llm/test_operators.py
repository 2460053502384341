"""Text operators on small rows made up for the tests, odd ones included."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailstar.llm import bpe, brown, decontaminate, exact, licenses, near, pii, quality, toxicity

SCHEMA = "doc_id long, text string, bucket string"  # one column more, with a name that operators use themselves


def frame(spark, texts, first=1):
    return spark.createDataFrame([(first + k, t, "x") for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd():
    return [None, "", " \n\t ", "one", "a b c d", "é ü 😀 " * 40, "word " * 30_000]


@pytest.fixture(scope="module")
def prose():
    draw = random.Random(7)
    words = [w + e for w in "river stone cloud paper green quiet early north table house".split() for e in ("", "s", "ed", "ing")]
    return [" ".join(draw.choice(words) for _ in range(draw.randrange(30, 90))) for _ in range(120)]


def test_exact_duplicates(spark, odd):
    texts = [*odd, "a  b\tc d", "a b c d", "A b c d", *odd]
    rows = {r.doc_id: r for r in exact.exact_duplicates(frame(spark, texts), bucket_keys=2).collect()}
    groups = {}
    for k, text in enumerate(texts, 1):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(k)
    for text, ids in groups.items():
        for k in ids:
            assert rows[k][1:] == (ids[0], len(ids), k == ids[0], hashlib.sha256(text.encode()).hexdigest())
    assert exact.exact_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_overfull_buckets_split():
    assert exact.split_buckets({0: 5, 1: 5, 2: 1, 3: 1}, 6, 2) == [0, 1, 2, 2]
    assert exact.split_buckets({}, 6, 2) == [0]


def test_personal_data(spark, odd):
    # All of these are made up; the card number is the usual test number.
    texts = ["a@b.com_x@y.org", "1.2.3.4.5.6.7.8 and 300.1.1.1", "pay by card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "+1 (017) 555-7713. +12", "iban DE89 3704 0044 0532 0130 00", "ssn 123-45-6789", "123-45-6789", "x" * 100_000 + "@", *odd]
    found = {r.doc_id: {(s.kind, s.value) for k in pii.KINDS for s in r[k.name]} for r in pii.find_personal_data(frame(spark, texts)).collect()}
    assert found[1] == {("email", "a@b.com"), ("email", "_x@y.org")}
    assert found[2] == {("ip", "1.2.3.4"), ("ip", "5.6.7.8")}
    assert found[3] == {("card", "4111 1111 1111 1111")}
    assert found[4] == {("phone", "+1 (017) 555-7713")}
    assert found[5] == {("iban", "DE89 3704 0044 0532 0130 00")}
    assert found[6] == {("ssn", "123-45-6789")}
    assert not any(found[k] for k in range(7, len(texts) + 1))


def test_tokens_as_the_tokenizers_library(spark, odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(3)
    texts = [*odd, "it's<|endoftext|> they'll\r\n\n  x", "a" * 5000, *("".join(draw.choices("aab e'st \n9é　!", k=50)) for _ in range(200))]
    rows = bpe.decode(bpe.encode(frame(spark, texts))).collect()
    for r in rows:
        text = texts[r.doc_id - 1] or ""
        assert r.ids == tokenizer.encode(text, add_special_tokens=False).ids and r.text == text


def test_near_duplicates(spark, odd, prose):
    edited = [" ".join(w for k, w in enumerate(t.split()) if k != 2) for t in prose[:40]]
    texts = [*odd, *prose, *edited, *(t.upper() for t in prose[:5])]
    sets, reach = {}, {}
    for k, text in enumerate(texts, 1):
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        reach[k] = k
    for _ in range(3):
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    reach[a] = reach[b] = min(reach[a], reach[b])
    rows = near.near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {k: (len(sets[k]), reach[k], reach[k] == k) for k in sets}


def test_near_duplicates_in_a_family_below_the_limit(spark):
    # Made-up letters from one template: any two are about 0.7 alike, each and its revision more.
    draw = random.Random(5)
    template = [f"word{k}" for k in range(200)]

    def changed(words, count):
        words = list(words)
        for at in draw.sample(range(0, 200, 5), count):
            words[at] = f"own{draw.random()}"
        return words

    letters = [changed(template, 3) for _ in range(400)]
    letters += [changed(x, 2) for x in letters]
    sets = [{tuple(x[i:i + 5]) for i in range(196)} for x in letters]
    reach = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if reach[a] != reach[b] and 100 * both >= 85 * (392 - both):
                low, high = sorted((reach[a], reach[b]))
                reach = [low if r == high else r for r in reach]
    assert len(set(reach)) > 100
    rows = near.near_duplicates(frame(spark, [" ".join(x) for x in letters], 0)).collect()
    assert [r.component_id for r in sorted(rows)] == reach


def test_benchmark_questions(spark, odd):
    question = "Alice has 12 apples and gives 5 km of rope to Bob. How many apples does Alice have left over today?"
    swapped = "so: Carol has 77 apples and gives 3 km of rope to Dave. How many apples does Carol have left over today? ok"
    torn = "Carol has 77 apples and gives 3 km of rope to Dave. How many apples does Erin have left over today?"
    items = spark.createDataFrame([(1, question), (2, "too short"), (3, None)], "item_id long, text string")
    rows = decontaminate.benchmark_leaks(frame(spark, [question, swapped, torn, *odd]), items).collect()
    assert {(r.doc_id, r.item_id, r.verbatim) for r in rows} == {(1, 1, True), (2, 1, False)}


def test_license_texts(spark, odd):
    known = licenses.known_licenses(spark)
    mit = {r.license: r.text for r in known.collect() if len(r.text) > 200}["MIT"]
    texts = [mit.replace("<year> <copyright holders>", "1999 Somebody").upper(), "x\nReleased under the MIT licence\ny", *odd]
    rows = {r.doc_id: (r.license, r.notices) for r in licenses.license_texts(frame(spark, texts), known).collect()}
    assert rows[1][0] == "MIT" and rows[2] == (None, ["MIT"])
    assert all(rows[k] == (None, None) for k in range(3, len(texts) + 1))


def test_classifiers_on_held_out_documents(spark, odd, prose):
    # "grob" and "fies" stand in for toxic words; shouting stands in for poor quality.
    texts = [*(t.upper() + "!!" if k % 3 == 0 else t for k, t in enumerate(prose)), *odd]
    texts = [t + " grob fies" if k < 120 and k % 4 == 1 else t for k, t in enumerate(texts)]
    docs = frame(spark, texts, 0)
    labels = spark.createDataFrame([(k, int(k % 3 != 0), int(k % 4 == 1)) for k in range(120)], "doc_id long, quality int, toxic int")
    held = F.col("doc_id") >= 80
    good = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit(docs, labels, held)).collect()}
    toxic = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit(docs, labels, held)).collect()}
    assert len(good) == len(toxic) == len(texts) and all(0 <= s <= 1 for s in [*good.values(), *toxic.values()])
    assert all((good[k] >= quality.GOOD) == (k % 3 != 0) for k in range(80, 120))
    assert min(toxic[k] for k in range(80, 120) if k % 4 == 1) > max(toxic[k] for k in range(80, 120) if k % 4 != 1)
    none = labels.limit(0)
    assert quality.score_quality(docs, quality.fit(docs, none, held)).count() == len(texts)
    assert toxicity.score_toxicity(docs, toxicity.fit(docs, none, held)).count() == len(texts)


def test_language_model(spark, odd, prose):
    import math
    from collections import Counter
    texts = [*prose, *odd]
    rows = brown.score_texts(frame(spark, texts, 0), F.col("doc_id") % 5 == 0).collect()
    counts = Counter(w for k, t in enumerate(texts) if k % 5 for w in brown.tokens_of(t or ""))
    total = sum(counts.values())
    for r in rows:
        tokens = brown.tokens_of(texts[r.doc_id] or "")
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert brown.score_texts(frame(spark, texts).limit(0), F.lit(False)).count() == 0
