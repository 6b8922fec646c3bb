"""The binary Golay code of length 23, used as a fuzzy hash of 23-bit words.

The code has 4096 codewords, any two at least 7 bits apart, and every 23-bit word lies
within 3 bits of exactly one of them. A word's keys are the indices of that codeword
and, if it is exactly 3 bits away, of the five codewords 4 bits away. Two words that
differ in at most 2 bits always share a key.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
# Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
KEYS = 6


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of each 12-bit message, and the error patterns of each syndrome (-1: none)."""
    check = np.arange(4096, dtype=np.int64) << 11
    for i in range(22, 10, -1):
        check ^= np.where(check >> i & 1, GENERATOR << (i - 11), 0)
    errors = np.full((2048, KEYS), -1, dtype=np.int64)
    used = np.zeros(2048, dtype=np.int64)
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            e = sum(1 << b for b in bits)
            s = check[e >> 11] ^ (e & 2047)
            errors[s, used[s]] = e
            used[s] += 1
    return check, errors


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Shape (n, 6): the 12-bit indices of the codewords near each word, -1 where there are fewer."""
    check, errors = _tables()
    words = words.astype(np.int64)
    near = errors[check[words >> 11] ^ (words & 2047)]
    return np.where(near >= 0, (words[:, None] ^ near) >> 11, -1)
