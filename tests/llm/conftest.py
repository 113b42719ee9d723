import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ti", "va") for b in ("", "n", "ra", "s", "to", "x")]


@pytest.fixture
def prose():
    """Makes up random texts of a given number of words, the same for the same seed."""

    def make(words, seed):
        return " ".join(random.Random(seed).choices(WORDS, k=words))

    return make
