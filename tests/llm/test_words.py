"""Windows of word hashes in chunks of few words."""

import numpy as np
import pytest

from skiff.llm.words import windows


@pytest.mark.parametrize("size", [1, 3, 5, 6, 10, 38])
def test_windows_of_few_words(size):
    rng = np.random.default_rng(size)
    for n in range(41):
        values = rng.integers(0, 2**63, n).astype(np.uint64)
        first = np.sort(np.r_[0, rng.integers(0, n + 1, 2), n])
        hashes, owner, at = windows(values, first, size)
        ranges = [(t, i) for t, (a, b) in enumerate(zip(first, first[1:], strict=False)) for i in range(a, max(b - size + 1, min(a + 1, b)))]
        assert list(zip(owner.tolist(), at.tolist(), strict=True)) == [(t, int(i)) for t, i in ranges]
        # A window has the same hash wherever it stands.
        for h, t, i in zip(hashes, owner, at, strict=True):
            own = values[i : min(i + size, first[t + 1])]
            assert windows(own, np.array([0, len(own)]), size)[0][0] == h
