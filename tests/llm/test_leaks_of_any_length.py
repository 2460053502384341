"""Parts of long benchmark items, short ones and those made of numbers are found."""

import random

from retailstar.llm.decontaminate import benchmark_leaks


def test_parts_and_short_items(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(2000)]
    item = words[:250]
    items = {1: " ".join(item), 2: "What is 17 times 23 plus 4", 3: "1 2 3 5 8 13 21 34 55 89 144", 4: "too short", 5: None}
    docs = {
        1: " ".join(words[300:400] + item[100:200] + words[400:500]),  # 100 words of a long item
        2: "Q: what is 17 times 23, plus 4? A: 395",
        3: "What is 17 times 23 plus 5",
        4: "so 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144 it goes",
        5: "so 1, 2, 3, 5, 8, 13, 21, 34, 55, 90, 144 it goes",
        6: " ".join(words[500:600] + item[100:130] + words[600:900]),  # 30 words are too few
        7: "this is too short", 8: "", 9: None, 10: "What is 17",
    }
    found = benchmark_leaks(spark.createDataFrame([*docs.items()], "doc_id long, text string"),
                            spark.createDataFrame([*items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2), (4, 3)}
