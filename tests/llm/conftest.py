"""Rows shared by the tests of the text operators."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ba", "ke", "lo", "mi", "ru", "ta", "ve", "so", "ni", "du"]


class Words:
    """Invented words and texts, the same on every run."""

    def __init__(self, seed: int = 1):
        self.random = random.Random(seed)

    def text(self, n: int, parts: int = 3) -> str:
        return " ".join("".join(self.random.choices(SYLLABLES, k=parts)) for _ in range(n))


@pytest.fixture
def words():
    return Words()
