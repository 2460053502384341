"""Quality scores of empty texts and of ties don't depend on the order of labels."""

import numpy as np

from retailstar.llm.quality import Neighbours, shapes


def test_empty_texts_and_ties():
    texts = ["a plain sentence of words", "SHOUTING!!! AND $$$ SIGNS ###"] * 40
    labels = np.array([1, 0] * 40)
    labels[:20] = 1  # equal texts with different labels
    scores = []
    for order in (np.arange(80), np.arange(80)[::-1]):
        model = Neighbours.fit(shapes([texts[k] for k in order]), labels[order])
        scores.append(model.score(["", *texts[:2], "another sentence of words"]))
    assert np.allclose(*scores, atol=1e-3)
    assert scores[0][0] == 0 and scores[0][1] > 0.9 and 0.1 < scores[0][2] < 0.4
