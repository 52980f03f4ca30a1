"""Words of texts as numbers, for work on word sequences in numpy.

A word is a run of bytes without ASCII white space. Each gets a 64-bit code,
and a run of words the code of their codes in order.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Word codes kept by each Python worker, in about 18 MB. Workers go on to other steps with them.
KEPT_WORDS = 50_000


class _Codes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        code = self[word] = xxh3_64_intdigest(word)
        return code


_codes = _Codes()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))


def run_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """The code of each run of ``length`` consecutive words; empty for fewer words."""
    count = len(codes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + count]
    return mixed(total)
