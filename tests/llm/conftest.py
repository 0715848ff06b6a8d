"""Texts for the operators' tests; also lets the tests import the helpers of this folder."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture
def odd_texts():
    """Texts made up for the tests: null, empty, blank, repeated, very long and unusual ones."""
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdeé漢") for _ in range(rnd.randint(1, 7))) for _ in range(300)]
    long = " ".join(rnd.choice(words) for _ in range(60_000))
    some = [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 60))) for _ in range(40)]
    return [None, "", " ", "\n\t ", "a", "A a", "▁x  ▁ y", "<|endoftext|> it's", "😀́  b\u0085c", *some, *some[:5], long, None, ""]
