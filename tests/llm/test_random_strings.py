"""How random strings look, against plain versions of the same tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from fleetdeck.llm import secret_scan


def plain_randomness(string: str, symbols: str) -> float:
    places, n, size = [symbols.index(c) for c in string], len(string), len(symbols)
    squares, free = sum(k * k for k in Counter(places).values()), size - 1
    uniform = (squares * size / n - n - free) / math.sqrt(2 * free)
    level = [(p - free / 2) / math.sqrt((size**2 - 1) / 12) for p in places]
    serial = sum(a * b for a, b in zip(level, level[1:])) / math.sqrt(n - 1)
    above = sum(x > 0 for x in level)
    turns = 1 + sum((a > 0) != (b > 0) for a, b in zip(level, level[1:]))
    mean = 2 * above * (n - above) / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = (turns - mean) / max(spread, 1e-3) if 0 < above < n else 10
    return max(uniform, 0) ** 2 + min(abs(runs), 10) ** 2 + min(abs(serial), 10) ** 2


def test_strings_of_all_encodings_and_lengths_are_judged_each_on_its_own():
    rng = random.Random(5)
    encodings = list(secret_scan.ENCODINGS.values())
    kinds = [rng.randrange(len(encodings)) for _ in range(200)]
    strings = ["".join(rng.choices(encodings[kind], k=rng.randint(20, 90))) for kind in kinds] + ["a" * 20, "az" * 15]
    kinds += [3, 3]
    found = secret_scan.randomness("".join(strings).encode(), np.array([len(x) for x in strings]), np.array(kinds))
    assert found == pytest.approx([plain_randomness(x, encodings[kind]) for x, kind in zip(strings, kinds, strict=True)])


def test_long_strings_are_noticed_wherever_a_search_finds_them():
    edges = ["", "x" * 19, "x" * 20, "x" * 19 + " x", "é" * 30, "é" + "aB3+/-_=" * 3, "x" * 19 + "." + "y" * 20, "a" * 10 + "\n" + "a" * 10]
    assert [secret_scan.has_long_string(text) for text in edges] == [False, False, True, False, False, True, True, False]
    rng = random.Random(7)
    for _ in range(300):
        text = "".join(rng.choices("ab=-. é", weights=[30, 30, 5, 5, 2, 2, 2], k=80))
        assert secret_scan.has_long_string(text) == bool(secret_scan._STRING.search(text))
