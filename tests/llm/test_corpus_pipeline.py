"""What the training data pipeline keeps."""

import corpus_pipeline
from retailstar.llm import near
from tests.llm.test_operators import frame


def test_training_data_keeps_one_of_two_documents_that_share_four_fifths(spark):
    words = [f"word{k}" for k in range(100)]
    docs = frame(spark, [" ".join(words), " ".join([*words[:50], "other", *words[51:96], *words[:4]])])
    assert [r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()] == [1]
    assert near.drop_near_duplicates(docs).count() == 2
