"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

from retailstar.llm.spelling import near_words, spelling_variants, word_counts


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1:] or len(a) == len(b) and a[at + 1:] == b[at + 1:])


def test_scan_finds_every_near_pair():
    draw = random.Random(1)
    for lead in (0, 0, 2):
        words = sorted({"xy"[:lead] + "".join(draw.choices("abc", k=draw.randrange(7))) for _ in range(150)})
        expected = {(a, b) for a in range(len(words)) for b in range(len(words)) if one_edit_apart(words[a], words[b])}
        assert set(near_words(words, lead)) == expected and len(list(near_words(words, lead))) == len(expected)


def expected_variants(counts, ratio):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= ratio * n else None
        rows[word] = [form, n, len(near), counts[form] if form else None]

    def root(word):
        return root(rows[word][0]) if rows[word][0] else word

    return {(w, form, root(w), n, near, form_n) for w, (form, n, near, form_n) in rows.items()}


def test_variants(spark):
    draw = random.Random(2)
    counts = {"".join(draw.choices("abé", k=draw.randrange(1, 9))): 2 * 3 ** draw.randrange(8) for _ in range(400)}
    counts["l" * 3000] = 5
    counts["l" * 3001] = 60
    words = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n int")
    for group_words in (20_000, 5):  # 5 makes groups split until they cannot
        assert set(map(tuple, spelling_variants(words, 3, group_words).collect())) == expected_variants(counts, 3)
    assert spelling_variants(words.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Letters letterS l3tters", "ÀLETTERS àletters Àletters", None, "", "short " * 9, "letters" * 9000, "letters_letters"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n int")
    found = {r.word: r.n for r in word_counts(docs, 7, 1).collect()}
    assert found == Counter({"letters": 4, "Àletters": 2, "àletters": 1, "letters" * 9000: 1})
