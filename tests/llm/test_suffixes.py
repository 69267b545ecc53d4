"""Suffix arrays and repeated substrings against plain sorting and counting."""

import random
from collections import Counter

import numpy as np
import pytest

from admart.llm.suffixes import FIRST_BYTE, repeated_starts, suffix_array


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefgh"])
def test_orders_suffixes(letters):
    rng = random.Random(3)
    for n in (0, 1, 2, 5, 40, 300):
        data = "".join(rng.choice(letters) for _ in range(n)).encode()
        text = np.r_[np.frombuffer(data, np.uint8).astype(np.int16) + FIRST_BYTE, np.int16(0)]
        want = sorted(range(n + 1), key=lambda i: data[i:])
        assert suffix_array(text, 2 * n + 2).tolist() == want


def test_repeated_substrings():
    rng = random.Random(4)
    for length in (4, 20):
        parts = ["".join(rng.choice("ab\0c") for _ in range(30)).encode() for _ in range(12)]
        texts = [b"".join(rng.choices(parts, k=rng.randint(0, 5)))[rng.randint(0, 9) :] for _ in range(60)]
        count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
        want = [[count[t[i : i + length]] > 1 for i in range(len(t) - length + 1)] for t in texts]
        assert [x.tolist() for x in repeated_starts(texts, length)] == want
