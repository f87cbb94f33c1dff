"""Words of texts as numbers, for work on whole batches of texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, as UTF-8 with A-Z in lower case; null has none."""
    return (text or "").encode().lower().split()


def word_hashes(split: Iterable[list[bytes]]) -> np.ndarray:
    """64-bit hashes of all words in a row."""
    return np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(split)), np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers, so that each bit depends on all."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring hashes; none where there are fewer."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for at in range(size):
        total = total * _MULTIPLIER + hashes[at : at + count]
    return mixed(total)
