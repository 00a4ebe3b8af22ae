"""Anchors of repeated passages are dealt evenly over the key space."""

import numpy as np
import pyarrow as pa

from gaugeflow.llm.blocks import cut_by_range
from gaugeflow.llm.repeats import byte_units, stretches


def test_no_part_of_the_key_space_is_crowded():
    letters = np.random.default_rng(3).integers(97, 123, 600_000).astype(np.uint8)
    found = stretches(byte_units(pa.array([letters.tobytes().decode()])), 400, 32)
    order = np.argsort(found.key)
    size = (found.windows + 399)[order]
    parts = np.add.reduceat(size, np.append(0, cut_by_range(found.key[order], 64)))
    assert len(parts) == 64 and parts.max() < 0.05 * size.sum()
