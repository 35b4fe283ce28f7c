"""Memory of the work on texts inside one task."""

import tracemalloc

import numpy as np
import pyarrow as pa

from ledgerlake.llm import quality


def test_scoring_many_texts_takes_little_memory():
    texts = pa.array([None] + ["made up words of a test " * 400] * 1200, pa.string())
    model = quality.QualityModel(np.ones(1 << quality.BUCKET_BITS), 0.0)
    tracemalloc.start()
    try:
        scores = quality.score_batch(model, texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(scores) == len(texts) and scores[0] == 0.5
    assert peak < 10 * texts.nbytes
