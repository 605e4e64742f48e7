"""Random text generators for the synthetic languages used in tests."""

from __future__ import annotations

import random

SYLLABLES = {
    "aa": "ka lo mi tu ra ne so pi".split(),
    "bb": "sch ung ber keit ach zü ver ein".split(),
    "cc": "да ло ми ст ра не ов ки".split(),
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, "bb")
    return " ".join(words)
