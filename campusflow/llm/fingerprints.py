"""Document fingerprints by consistent weighted sampling of word counts.

Every sample draws, for each word, two gamma variates and a uniform one from
the word's hash, and picks the word whose weighted draw is smallest. Two
documents pick alike with a probability equal to their generalised Jaccard
similarity: the sum of the smaller counts over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.hashing import GOLDEN, hash_words, mix, words_of
from campusflow.llm.slices import by_text_size
from campusflow.session import ship_package

SAMPLES = 64
#: Text that is fingerprinted at once; bounds the table of draws per word.
CHUNK_BYTES = 2_000_000
LOW_BITS = np.uint64(0xFFFFFFFF)


def draws(words: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word and sample: shape r ~ Gamma(2, 1), offset b ~ U(0, 1) and the log of a word's draw at count 1."""
    seeds = mix(np.arange(1, 3 * samples + 1, dtype=np.uint64) * GOLDEN).reshape(3, samples)

    def uniform(bits: np.ndarray) -> np.ndarray:
        return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2.0 ** -32)

    def gamma(seed: np.ndarray) -> np.ndarray:
        bits = mix(words[:, None] ^ seed)
        return -np.log(uniform(bits >> np.uint64(32)) * uniform(bits & LOW_BITS) + np.float32(1e-30))

    r, c = gamma(seeds[0]), gamma(seeds[1])
    b = uniform(mix(words[:, None] ^ seeds[2]) >> np.uint64(32))
    return r, b, np.log(c) - r * (1 - b)


def fingerprints(texts: list[str], samples: int = SAMPLES) -> np.ndarray:
    """One row of ``samples`` 16-bit values per text; texts without words get zeros."""
    counted = [np.unique(hash_words(words_of(text)), return_counts=True) for text in texts]
    out = np.zeros((len(texts), samples), np.uint16)
    if not sum(len(words) for words, _ in counted):
        return out
    vocabulary, place = np.unique(np.concatenate([words for words, _ in counted]), return_inverse=True)
    r, b, once = draws(vocabulary, samples)
    columns, at = np.arange(samples), 0
    for row, (words, counts) in enumerate(counted):
        rows = place[at:at + len(words)]
        at += len(words)
        if not len(words):
            continue
        drawn = once[rows]
        level = np.zeros((len(words), samples), np.int32)
        often = np.flatnonzero(counts > 1)
        if len(often):
            again = rows[often]
            level[often] = np.floor(np.log(counts[often]).astype(np.float32)[:, None] / r[again] + b[again])
            drawn[often] -= r[again] * level[often]
        best = drawn.argmin(axis=0)
        picked = mix(words[best] + level[best, columns].astype(np.uint64) * GOLDEN)
        out[row] = (picked >> np.uint64(48)) | np.uint64(1)
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of equal samples: an estimate of the generalised Jaccard similarity."""
    return (one == other).mean(axis=-1)


def compare_texts(rows: DataFrame, text_col: str = "text", others: tuple[str, ...] = (), samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of the texts in each row, and how like the first one the others are.

    The text columns give way to ``fingerprint`` and, for each of ``others``,
    ``<name>_fingerprint`` and ``near_<name>``, a likeness from 0 to 1; all
    other columns stay, but for any of these names. A null text is an empty one,
    and two texts without words are alike. A text that comes up several times in
    neighbouring rows is fingerprinted once.
    """
    ship_package(rows.sparkSession)
    columns = [text_col, *others]
    added = {"fingerprint": "string"}
    for name in others:
        added |= {f"{name}_fingerprint": "string", f"near_{name}": "double"}
    types = rows.drop(*columns, *added).schema
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in columns]
    rows = rows.select(*texts, *types.names)
    for name, kind in added.items():
        types = types.add(name, kind)
    return rows.mapInArrow(lambda batches: _compare_batches(batches, len(columns), samples, types.names), types)


def _compare_batches(batches: Iterator[pa.RecordBatch], columns: int, samples: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in by_text_size(batches, 0, CHUNK_BYTES):
        places: dict[str, int] = {}
        at = [[places.setdefault(text, len(places)) for text in column.to_pylist()] for column in batch.columns[:columns]]
        prints = fingerprints(list(places), samples)
        shown = pa.array([value.astype(">u2").tobytes().hex() for value in prints], pa.string())
        out = [*batch.columns[columns:], shown.take(pa.array(at[0], pa.int64()))]
        for other in at[1:]:
            out += [shown.take(pa.array(other, pa.int64())), pa.array(likeness(prints[at[0]], prints[other]), pa.float64())]
        yield pa.RecordBatch.from_arrays(out, names)
