"""Word shingle (n-gram) hashing."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so every hash can be reproduced in SQL.
SEED = 42


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the unsigned XXH64 of each space-joined shingle of ``shingle_words`` words, including duplicates.

    A-Z is lowercased and the text is split on ASCII whitespace. A text shorter than ``shingle_words`` produces
    a single shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
