"""Word and shingle hashes shared by the text operators.

A word is a run of characters other than ASCII white space, with A-Z
lower-cased; ``bytes.lower`` and ``bytes.split`` follow exactly that rule.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Odd 64-bit multipliers: the golden ratio, and the two of the splitmix64 finaliser.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)

#: Memory that one worker may spend on the hashes of words it has seen, and what an entry takes beside its word.
MAX_CACHED_BYTES = 32 << 20
ENTRY_BYTES = 150
#: Byte table: ASCII letters in lower case, ASCII punctuation as spaces.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else ord(" ") for c in range(256)).lower()


class _WordHashes(dict):
    """64-bit hash of each word seen by this worker; emptied when it grows too large."""

    size = 0

    def __missing__(self, word: bytes) -> int:
        self.size += len(word) + ENTRY_BYTES
        if self.size > MAX_CACHED_BYTES:
            self.clear()
            self.size = len(word) + ENTRY_BYTES
        value = self[word] = xxh3_64_intdigest(word)
        return value


_WORDS = _WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_A
    values = (values ^ (values >> np.uint64(27))) * MIX_B
    return values ^ (values >> np.uint64(31))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def plain_words(data: bytes) -> list[bytes]:
    """Words of a UTF-8 text in lower case, with ASCII punctuation read as white space."""
    return data.translate(PLAIN).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` word hashes, in order of position.

    With fewer words the whole sequence makes one shingle; without words
    there is none.
    """
    if len(words) == 0:
        return words
    span = min(size, len(words))
    runs = len(words) - span + 1
    out = np.full(runs, span, np.uint64)
    for k in range(span):
        out = out * GOLDEN + words[k:k + runs]
    return mix(out)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    return np.unique(shingle_hashes(hash_words(words_of(text)), size))
