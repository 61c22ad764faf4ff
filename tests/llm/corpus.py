"""Small made-up corpora for tests, with copies, edits and odd rows."""

from __future__ import annotations

import random
import re

ODD_TEXTS = [None, "", " \n\t ", "one", "One", "one two", "  été \U0001f600", "same " * 40, "x" * 5000]


def made_up_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeno", k=rng.randint(1, 6))) for _ in range(n)]


def near_copies(seed: int, originals: int = 40, copies: int = 6, longest: int = 120) -> list[str]:
    """Invented texts of many lengths, each with copies that differ in up to a fifth of their words."""
    rng, texts = random.Random(seed), []
    for _ in range(originals):
        words = made_up_words(rng, rng.randint(3, longest))
        texts.append(" ".join(words))
        for _ in range(copies):
            changed = [w if rng.random() > rng.choice([0, 0.01, 0.03, 0.2]) else "changed" for w in words]
            texts.append(rng.choice([" ", "\n"]).join(changed))
    return texts


def plain_words(text: str | None) -> list[str]:
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


def reachable(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """Smallest id that links reach from each id."""
    lowest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest
