"""Toxic documents that only a rare phrase gives away."""

import random

from pyspark.sql import functions as F

from retailstar.llm import toxicity
from tests.llm.test_operators import frame


def test_a_phrase_of_few_documents_counts(spark):
    # Made up: "quer denk" stands in for a toxic phrase of harmless words that 20 documents have, "murks" for a common toxic word.
    draw = random.Random(11)
    plain = [" ".join(draw.choice("river stone cloud paper green quiet early north table house".split()) for _ in range(30)) for _ in range(402)]
    texts = [t + (" quer denk" if k < 20 or k == 400 else " quer river denk" + " murks" * (k < 200)) for k, t in enumerate(plain)]
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(400)], "doc_id long, toxic int")
    model = toxicity.fit(frame(spark, texts, 0), labels, F.col("doc_id") >= 400)
    assert model.ratio(texts[400]) > model.ratio(texts[401]) + 0.5
    assert model.score(texts[400]) >= toxicity.TOXIC > model.score(texts[401])
