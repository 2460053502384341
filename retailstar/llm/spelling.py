"""Groups spelling variants: words one edit apart, each led to its common form.

The vocabulary is cut into groups within which all near pairs lie. Two words
one edit apart agree either in the first half of their letters or in the last
half, so each word joins one group by its beginning and one by its end. A group
that is still too large is halved again in the same way; since at most two
letters of its words can then differ, that ends with small groups.

Each group is a sorted list. For one word, the list behind it is scanned with three
cells of the edit matrix per letter. Neighbours in the list share a prefix, so its
rows are kept; and where a prefix alone takes more than one edit, all words
that begin with it are skipped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.text import id_and_text
from retailstar.scratch import written

#: Letters of a word: A to Z and the letters (and two signs) of Latin-1 from U+00C0 on.
LETTER = "[A-Za-zÀ-ÿ]"
#: Shorter words are left out, as most words of few letters have unrelated neighbours.
LEAST_LETTERS = 7
#: A common form is at least this many times as frequent as its variant.
FORM_RATIO = 10
#: Words of a group beyond which it is halved.
GROUP_WORDS = 20_000
#: Distinct words that a task counts before it passes them on.
_COUNTED = 300_000
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = 2) -> DataFrame:
    """``word`` and its count ``n``: runs of letters in whole texts, A to Z
    lower-cased, with at least ``least_letters`` letters and ``least_count``
    occurrences."""
    run = re.compile(LETTER + "{%d,}" % least_letters)

    def rows(counts: Counter) -> pa.RecordBatch:
        found: Counter = Counter()
        for word, n in counts.items():
            found[word.lower() if word.isascii() else word.translate(_LOWER)] += n
        return pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(run.findall(text.as_py()))
                if len(counts) > _COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = id_and_text(docs).select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def halved(groups: DataFrame) -> DataFrame:
    """Each word once by the first half and once by the last half of the letters
    that its group does not share yet.

    A group holds words of ``size`` or ``size`` + 1 letters which share their
    first ``lead`` and last ``tail`` ones. Only pairs that first differ before
    letter ``until`` belong to it, so that each pair is found in one group.
    """
    half = F.expr("(size - lead - tail) div 2")
    parts = F.array(
        F.struct((F.col("lead") + half).alias("lead"), F.col("tail"), F.col("until")),
        F.struct(F.col("lead"), (F.col("tail") + half).alias("tail"), F.least("until", F.col("lead") + half).alias("until")))
    cut = groups.select("word", "n", "size", F.explode(parts).alias("part")).select("word", "n", "size", "part.*")
    shared = F.concat_ws(" ", "size", "lead", "tail", "until", F.expr("left(word, cast(lead as int))"), F.expr("right(word, cast(tail as int))"))
    return cut.withColumn("group", shared)


def near_words(words: list[str], lead: int = 0) -> Iterator[tuple[int, int]]:
    """Pairs of positions in the sorted list ``words`` that are exactly one edit
    apart, each in both orders. All words share their first ``lead`` letters."""
    shared = [len(commonprefix(pair)) for pair in zip(words, words[1:])] + [0]
    longest = max(map(len, words), default=0)
    # Row d: edits between a word's first d letters and the first d - 1, d and d + 1 of the one sought.
    rows = [(1, 0, 1) if lead else (9, 0, 1)] * (longest + 1)
    for k, sought in enumerate(words):
        padded = sought + "\0" * (longest + 2 - len(sought))
        at, depth = k + 1, lead
        while at < len(words):
            word = words[at]
            less, same, more = rows[depth]
            while depth < len(word) and (less < 2 or same < 2 or more < 2):
                letter = word[depth]
                less = min(less + (letter != padded[depth - 1]), same + 1)
                same = min(same + (letter != padded[depth]), more + 1, less + 1)
                more = min(more + (letter != padded[depth + 1]), same + 1)
                depth += 1
                rows[depth] = less, same, more
            if less > 1 and same > 1 and more > 1:
                at = bisect_left(words, word[:depth - 1] + chr(ord(word[depth - 1]) + 1), at + 1)
            else:
                if -1 <= len(sought) - len(word) <= 1 and (less, same, more)[len(sought) - len(word) + 1] == 1:
                    yield k, at
                    yield at, k
                at += 1
            depth = min(depth, shared[at - 1])


def _near_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and group: its near words and the most frequent of them. Rows come sorted by group and word."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("group", "word", "n", "size", "lead", "until"))))
    found: list[tuple] = []
    for _, members in groupby(rows, itemgetter(0)):
        _, words, counts, sizes, leads, untils = zip(*members)
        near: dict[int, list[int]] = {}
        for k, other in near_words(words, leads[0]) if len(words) > 1 else ():
            a, b = words[k], words[other]
            if len(a) + len(b) <= 2 * sizes[0] + 1 and a[:untils[0]] != b[:untils[0]]:
                near.setdefault(k, []).append(other)
        for k, others in near.items():
            best = min(others, key=lambda other: (-counts[other], words[other]))
            found.append((words[k], len(others), counts[best], words[best]))
        if len(found) > 10_000:
            yield _batch(found)
            found = []
    yield _batch(found)


def _batch(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                                      ["word", "n_near", "form_n", "form"])


def spelling_variants(words: DataFrame, form_ratio: int = FORM_RATIO, group_words: int = GROUP_WORDS) -> DataFrame:
    """One row per row of ``words`` (distinct ``word``, count ``n``): ``word``,
    ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``n_near`` counts the words exactly one inserted, deleted or replaced letter
    away. ``form`` is the most frequent of them (of equals, the first in
    code-point order), if at least ``form_ratio`` times as frequent as the word,
    else null. ``root`` is where following forms ends. Null words are left out;
    an empty table gives no rows.
    """
    words = written(words.where("word is not null").select("word", F.col("n").cast("bigint").alias("n")), "vocabulary")
    length = F.char_length("word")
    whole = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"), F.lit(0).alias("lead"),
                         F.lit(0).alias("tail")).withColumn("until", F.col("size") + 1)
    groups = written(halved(whole), "word-groups")
    while True:
        large = groups.groupBy("group").count().where(F.col("count") > group_words).select("group")
        divisible = written(groups.where("size - lead - tail > 1").join(large, "group", "left_semi"), "large-groups")
        if divisible.isEmpty():
            break
        rest = groups.join(divisible.select("group").distinct(), "group", "left_anti")
        groups = written(rest.unionByName(halved(divisible)), "word-groups")

    near = (groups.repartition("group").sortWithinPartitions("group", "word")
            .mapInArrow(_near_in_groups, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")))
    common = -F.col("best.rank") >= form_ratio * F.col("n")
    variants = written(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, -F.col("best.rank")).alias("form_n")), "variants")

    # Every step leads to a word at least form_ratio times as frequent, so chains are short; each turn doubles their reach.
    roots = variants.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
    return (variants.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
