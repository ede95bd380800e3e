"""What a language model is fitted on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from airtrace.llm.language_id import WeighedTexts, tf_idf


def test_weights_are_computed_from_flat_counts_in_the_given_order():
    used, counts = [[0, 2], [], [1]], [[3, 1], [], [7]]
    column = lambda rows, kind: pa.chunked_array([pa.array(rows[:2], pa.list_(kind)), pa.array(rows[2:], pa.list_(kind))])
    idf = np.array([1.0, 2.0, 3.0])
    texts = WeighedTexts(pa.table({"used": column(used, pa.int16()), "counts": column(counts, pa.int32())}), np.array([2, 0, 1]), idf)
    assert len(texts) == 3
    for k, (buckets, weights) in zip([2, 0, 1], texts):
        wanted = tf_idf(np.array(used[k], int), np.array(counts[k], int), idf)
        assert buckets.tolist() == used[k] and weights.tolist() == wanted[1].tolist()
    assert texts.counts.dtype == np.int32 and len(texts.counts) == 3
