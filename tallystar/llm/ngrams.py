"""Hashed character n-gram profiles of whole texts, for linear classifiers."""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import cache

import numpy as np

SPACE, LETTER_A, LETTER_CAPITAL, DIGIT = 32, 97, 65, 48


def code_points(text: str) -> np.ndarray:
    """The text's code points as unsigned 32-bit integers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


@cache
def _table(kind: str) -> np.ndarray:
    """For every code point, the code that stands for it in one kind of profile."""
    rule: Callable[[int, str], int] = {
        # Letters as themselves in lower case, all else as space.
        "letters": lambda i, c: (ord(c.lower()) if len(c.lower()) == 1 else i) if c.isalpha() else SPACE,
        # Letters by case and digits as one code each, punctuation as itself.
        "shapes": lambda i, c: (LETTER_CAPITAL if c.isupper() else LETTER_A) if c.isalpha() else DIGIT if c.isdigit() else i,
    }[kind]
    return np.fromiter((rule(i, chr(i)) for i in range(sys.maxunicode + 1)), np.uint32, sys.maxunicode + 1)


def letters(text: str) -> np.ndarray:
    """Lower-case letters, each run of other characters as one space, with a space at both ends."""
    codes = np.concatenate(([SPACE], _table("letters")[code_points(text)], [SPACE])).astype(np.uint32)
    space = codes == SPACE
    return codes[np.concatenate(([True], ~(space[1:] & space[:-1])))]


def shapes(text: str) -> np.ndarray:
    """The text with its letters and digits reduced to their kind."""
    return _table("shapes")[code_points(text)]


def profile(codes: np.ndarray, longest: int, bits: int) -> np.ndarray:
    """Square roots of the shares of all 1- to ``longest``-grams, hashed to 2**bits places; all zero without codes."""
    counts = np.zeros(1 << bits)
    grams = np.zeros(len(codes), np.uint32)
    for n in range(1, min(longest, len(codes)) + 1):
        grams = grams[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
        places = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
        counts += np.bincount(places, minlength=1 << bits)
    total = counts.sum()
    return np.sqrt(counts / total).astype(np.float32) if total else counts.astype(np.float32)
