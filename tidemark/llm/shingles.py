"""Words of texts and hashes of runs of words, computed for many texts at once.

Texts are compared by their words: runs of letters and digits, in lower case.
Any other character only separates words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Bytes that are hashed at a time; longer texts are taken in parts.
PART_BYTES = 1 << 20

#: Signs and spaces beyond ASCII, which separate words as ASCII ones do.
_SIGNS = re.compile("[\x80-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\xd7\xf7\u2000-\u206f\u3000-\u303f\ufffd]")
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BASE = 0x9E3779B97F4A7C17  # odd, so it has an inverse; 3 modulo 4
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    letters = [b for b in range(256) if _WORD.fullmatch(bytes([b]))]
    values[np.setdiff1d(np.arange(256), letters)] = 0
    return values


def _powers(base: int) -> np.ndarray:
    factors = np.full(PART_BYTES + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_VALUES, _POWERS, _INVERSES = _byte_values(), _powers(_BASE), _powers(_INVERSE)


def plain_bytes(text: str | None) -> bytes:
    """A text in lower case whose words are separated by ASCII characters only."""
    text = (text or "").lower()
    return (text if text.isascii() else _SIGNS.sub(" ", text)).encode("utf-8", "replace")


def words(text: str | None) -> list[bytes]:
    return _WORD.findall(plain_bytes(text))


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of up to PART_BYTES bytes begin, and their hashes."""
    values = _VALUES[np.frombuffer(data, np.uint8)]
    inside = np.concatenate(([False], values != 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _POWERS[: len(data)], dtype=np.uint64)))
    return starts, mix((sums[ends] - sums[starts]) * _INVERSES[starts])


def _parts(data: bytes) -> Iterator[bytes]:
    """Cut at spaces into parts of up to PART_BYTES; longer runs without any are cut anywhere."""
    at = 0
    while len(data) - at > PART_BYTES:
        end = data.rfind(b" ", at, at + PART_BYTES) + 1 or at + PART_BYTES
        yield data[at:end]
        at = end
    yield data[at:]


def word_hashes(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order."""
    waiting: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        starts, hashes = _hash_words(b"\n".join(waiting))
        begins = np.cumsum([0] + [len(data) + 1 for data in waiting])
        bounds = np.searchsorted(starts, begins)
        yield from (hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:]))

    for text in texts:
        data = plain_bytes(text)
        if waiting and size + len(data) + 1 > PART_BYTES:
            yield from flush()
            waiting, size = [], 0
        if len(data) > PART_BYTES:
            yield np.concatenate([_hash_words(part)[1] for part in _parts(data)])
        else:
            waiting.append(data)
            size += len(data) + 1
    if waiting:
        yield from flush()


def shingle_hashes(hashes: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``width`` words; fewer words make one run, none make none."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    runs = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(_BASE) + hashes[k : len(hashes) - width + 1 + k]
    return mix(runs)
