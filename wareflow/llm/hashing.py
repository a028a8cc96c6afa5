"""64-bit hashes of words and word shingles, computed for a whole text at once with numpy.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D; A-Z count as a-z.
The hashes depend on the text alone, so every worker of a cluster agrees on them.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_SPACE = 32

_random = np.random.Generator(np.random.PCG64(20240229))
# A random 64-bit value per byte value and per place in a shingle; odd factors keep all bits.
_BYTE_VALUES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(64, np.uint64)


def _powers_to(length: int) -> np.ndarray:
    """Powers 0 .. length - 1 of the base, modulo 2**64; the table grows with the longest word."""
    global _powers
    if len(_powers) < length or _powers[1] == 1:
        grown = np.full(max(length, 64), _BASE)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in order; A-Z lower-cased; none for a null or blank text."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(text: str | None) -> np.ndarray:
    """One unsigned 64-bit hash per word of the text, in order."""
    joined = b" ".join(split_words(text))
    if not joined:
        return np.empty(0, np.uint64)
    data = np.frombuffer(joined, np.uint8)
    breaks = np.flatnonzero(data == _SPACE)
    starts = np.concatenate(([0], breaks + 1))
    lengths = np.diff(np.concatenate((starts, [len(data) + 1])))
    place = np.arange(len(data)) - np.repeat(starts, lengths)[: len(data)]
    values = _BYTE_VALUES[data] * _powers_to(int(lengths.max()))[place]
    values[breaks] = 0
    return mix(np.add.reduceat(values, starts))


def shingle_hashes(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``width`` words, given the words' hashes, in order.

    Fewer words than ``width`` form one shingle; no words, none.
    """
    if len(words) == 0:
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    factors = _powers_to(width + 1)
    total = np.full(count, np.uint64(width))
    for k in range(width):
        total += words[k : k + count] * factors[k + 1]
    return mix(total)


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The text's distinct shingles as sorted hashes."""
    return np.unique(shingle_hashes(word_hashes(text), width))
