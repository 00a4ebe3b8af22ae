"""The index finds exactly the windows that its sequences hold, in its own texts and in others."""

import numpy as np
import pytest

from gaugeflow.llm.fmindex import FMIndex


@pytest.mark.parametrize("depth", [2, 3, 5, 13])
@pytest.mark.parametrize("letters", [2, 6])
def test_windows_of_other_texts(depth, letters):
    draw = np.random.default_rng(depth * letters)
    held = [draw.integers(1, letters + 1, n) for n in draw.integers(0, 60, 12)]
    index = FMIndex(np.concatenate([np.append(x, 0) for x in held]), letters + 2, depth)
    windows = {tuple(x[i:i + depth]) for x in held for i in range(len(x) - depth + 1)}
    asked = [*held, *(draw.integers(1, letters + 2, n) for n in draw.integers(0, 60, 12))]  # one symbol is in no sequence
    size = np.array([len(x) for x in asked])
    start = np.cumsum(size) - size
    found = index.search(np.concatenate(asked), start, size)
    for x, s in zip(asked, start):
        assert [g >= 0 for g in found[s:s + len(x)]] == [tuple(x[i:i + depth]) in windows for i in range(len(x))]
        groups = {}
        for i, g in enumerate(found[s:s + len(x)]):
            if g >= 0:
                assert groups.setdefault(g, tuple(x[i:i + depth])) == tuple(x[i:i + depth])


def test_a_match_goes_on_after_a_repeated_symbol():
    found = FMIndex(np.array([1, 2, 3, 4, 5, 0]), 6, 3).search(np.array([1, 2, 3, 3, 4, 5]), np.array([0]), np.array([6]))
    assert (found >= 0).tolist() == [True, False, False, True, False, False]
