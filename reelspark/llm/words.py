"""Words of a text as 64-bit numbers, computed for the whole text at once."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd

STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that are looked at together. What is computed of them takes about 40 times their room.
SLICE = 1 << 18
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A number for each run of characters other than ASCII white space, with A-Z taken as a-z."""
    return hashes((text or "").encode("utf-8", "replace"))[0]


def hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The words' numbers, and where each word begins."""
    signs = np.frombuffer(text.lower(), np.uint8)  # of bytes, only A-Z are lower-cased
    inside = np.flatnonzero((signs != 32) & ((signs < 9) | (signs > 13)))
    if not len(inside):
        return np.empty(0, np.uint64), inside
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)  # where words begin
    sizes = np.diff(first, append=len(inside))
    place = np.arange(len(inside)) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), STEP | np.uint64(1)))
    return mixed(np.add.reduceat((signs[inside].astype(np.uint64) + np.uint64(1)) * powers[place], first)), inside[first]


def distinct_words(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same numbers for many texts: those of the distinct words, which of them stands where, and each text's length."""
    each = [(t or "").encode("utf-8", "replace") for t in texts]
    ends, text = np.cumsum([len(t) + 1 for t in each]), b" ".join(each)
    words, begins, at = [np.empty(0, np.uint64)], [np.empty(0, int)], 0
    while at < len(text):
        gap = SPACE.search(text, at + SLICE)
        end = gap.start() if gap else len(text)
        own, first = hashes(text[at:end])
        words.append(own)
        begins.append(first + at)
        at = end
    which, names = pd.factorize(np.concatenate(words))
    return names, which, np.diff(np.searchsorted(np.concatenate(begins), ends), prepend=0)
