"""Invented prose and plain lower-casing, for the tests of this folder."""

import random
from string import ascii_lowercase, ascii_uppercase

SYLLABLES = ["ta", "ri", "mo", "ke", "lu", "son", "ver", "dal", "pin", "gor"]


def prose(seed: int, words: int, syllables=SYLLABLES, width: int = 3) -> str:
    """Invented sentences, made up for the tests."""
    rng = random.Random(seed)
    out = ["".join(rng.choices(syllables, k=width)) for _ in range(words)]
    return " ".join(w + ("." if i % 7 == 6 else "") for i, w in enumerate(out))


def lowered(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
