"""Licence notices in documents, found by MinHash bands over overlapping windows.

For every template size, windows slide over a text, each long enough to hold a
whole notice. A window and a template that share one band of minimum hashes
are a candidate; the share of the template's shingles that the window holds
decides. The number of bands follows from how alike the worst window may be,
so that a notice is missed with a chance below ``MISSED``. Templates shorter
than a shingle are looked up as a whole at every word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.hashing import GOLDEN, PLAIN, hash_words, mix, plain_words, shingle_hashes
from campusflow.llm.license_texts import NOTICES
from campusflow.session import ship_package

SHINGLE = 5
PERCENT = 80
ROWS = 2
MISSED = 1e-5
#: Words between a copyright line and the licence that it belongs to, at most.
BESIDE = 25
#: Shingles that are hashed at once, so that the arrays stay in the processor's cache.
CHUNK = 60_000
NONE = np.uint32(0xFFFFFFFF)
#: An odd multiplier, the golden ratio in 32 bits.
FACTOR = np.uint32(0x9E3779B1)
WORD = re.compile(rb"\S+")


class NoticeIndex:
    """Templates by size, with their band hashes."""

    def __init__(self, notices: Mapping[str, list[str]], shingle: int = SHINGLE, percent: int = PERCENT):
        self.shingle, self.percent = shingle, percent
        self.names, self.sets = [], []
        self.lines: dict[int, dict[int, list[int]]] = {}  # templates of few words by length and hash
        for name, texts in notices.items():
            for text in texts:
                words = hash_words(plain_words(text.encode()))
                elements = np.unique(shingle_hashes(words, shingle))
                if 0 < len(words) < shingle:
                    self.lines.setdefault(len(words), {}).setdefault(int(elements[0]), []).append(len(self.names))
                    elements = elements[:0]
                self.names.append(name)
                self.sets.append(elements)
        self.sizes = {}
        for size in sorted({len(elements) for elements in self.sets} - {0}):
            step = max(1, size // 4)
            width = size + step - 1
            need = -(-percent * size // 100)
            alike = need / (width + size - need)
            bands = math.ceil(math.log(MISSED) / math.log(1 - alike ** ROWS)) if alike < 1 else 1
            self.sizes[size] = width, step, bands
        self.functions = ROWS * max((bands for _, _, bands in self.sizes.values()), default=0)
        self.seeds = mix(np.arange(1, self.functions + 1, dtype=np.uint64) * GOLDEN).astype(np.uint32) | np.uint32(1)
        self.bands: dict[int, list[dict[int, list[int]]]] = {}
        self.known: dict[int, np.ndarray] = {}
        for size, (_, _, bands) in self.sizes.items():
            members = [i for i, elements in enumerate(self.sets) if len(elements) == size]
            tables, seen = [], np.zeros((bands, 1 << 16), bool)
            for band in range(bands):
                table: dict[int, list[int]] = {}
                for i in members:
                    hashes = _short(self.sets[i])
                    low = [(hashes * self.seeds[ROWS * band + row]).min(keepdims=True) for row in range(ROWS)]
                    key = int(_band_key(low)[0])
                    table.setdefault(key, []).append(i)
                    seen[band, key >> 16] = True
                tables.append(table)
            self.bands[size], self.known[size] = tables, seen

    def candidates(self, elements: np.ndarray, gaps: np.ndarray) -> set[tuple[int, int]]:
        """``(template, window start)`` where a band agrees; ``gaps`` marks places without a shingle."""
        found: set[tuple[int, int]] = set()
        low: dict[int, list[np.ndarray]] = {size: [] for size in self.sizes}
        hashes = _short(elements)
        for function in range(self.functions):
            values = hashes * self.seeds[function]
            values[gaps] = NONE
            spans, span = [values], 1  # spans[p] holds the smallest of 2^p neighbours
            while 2 * span <= max(width for width, _, _ in self.sizes.values()):
                values = np.minimum(values[:-span], values[span:])
                spans.append(values)
                span *= 2
            for size, (width, step, bands) in self.sizes.items():
                if function >= ROWS * bands:
                    continue
                power = width.bit_length() - 1
                rest, source = width - (1 << power), spans[power]
                count = len(source) - rest
                low[size].append(np.minimum(source[:count:step], source[rest::step]))
                if len(low[size]) == ROWS:
                    band = function // ROWS
                    keys = _band_key(low[size])
                    low[size] = []
                    for at in np.flatnonzero(self.known[size][band][keys >> np.uint32(16)]).tolist():
                        for template in self.bands[size][band].get(int(keys[at]), ()):
                            found.add((template, at * step))
        return found

    def matches(self, texts: list[str]) -> list[list[tuple[int, int, int, float]]]:
        """Per text, ``(template, first word, end word, share)`` of every notice."""
        words = [hash_words(plain_words(text.encode("utf-8", "surrogatepass"))) for text in texts]
        longest = max((width for width, _, _ in self.sizes.values()), default=0)
        sets = [shingle_hashes(w, self.shingle) for w in words]
        starts = np.cumsum([0, *map(len, sets)])
        elements = np.concatenate([*sets, np.zeros(longest, np.uint64)])
        gaps = np.arange(len(elements)) >= starts[-1]
        found: list[list[tuple[int, int, int, float]]] = [[] for _ in texts]
        for begin in range(0, int(starts[-1]), CHUNK):
            part = slice(begin, begin + CHUNK + 2 * longest)  # every window lies whole in some chunk
            for template, at in self.candidates(elements[part], gaps[part]):
                at += begin
                width = self.sizes[len(self.sets[template])][0]
                first, last = np.searchsorted(starts, [at, at + width - 1], "right") - 1
                for text in range(first, min(last + 1, len(texts))):  # a window may reach into later texts
                    match = self._check(sets[text], template, at - int(starts[text]))
                    if match:
                        found[text].append((template, *match))
        for length, templates in self.lines.items():
            wanted = np.array(list(templates), np.uint64)
            for text, one in enumerate(words):
                runs = shingle_hashes(one, length)
                for at in np.flatnonzero(np.isin(runs, wanted)).tolist():
                    found[text] += [(template, at, at + length, 1.0) for template in templates[int(runs[at])]]
        return [self._apart(rows) for rows in found]

    def _check(self, elements: np.ndarray, template: int, at: int) -> tuple[int, int, float] | None:
        """Where the window's part of the template lies, if it holds enough of its shingles."""
        wanted = self.sets[template]
        width, step, _ = self.sizes[len(wanted)]
        begin = max(0, at - step)
        inside = np.flatnonzero(np.isin(elements[begin:max(0, at + width + step)], wanted))
        held = len(np.unique(elements[begin + inside]))
        if 100 * held < self.percent * len(wanted):
            return None
        return begin + int(inside[0]), begin + int(inside[-1]) + self.shingle, held / len(wanted)

    def _apart(self, rows: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int, float]]:
        """Of overlapping matches the one with most shingles, in order of place.

        One shorter than a shingle yields to any longer one up to ``BESIDE`` words away.
        """
        kept: list[tuple[int, int, int, float]] = []

        def rank(row):
            template, first, end, share = row
            return -round(share * len(self.sets[template])), -share, end - first, first, template

        def clear(row, other):
            between = BESIDE if row[2] - row[1] < self.shingle <= other[2] - other[1] else 0
            return row[2] + between <= other[1] or other[2] + between <= row[1]

        for row in sorted(set(rows), key=rank):
            if all(clear(row, other) for other in kept):
                kept.append(row)
        return sorted(kept, key=lambda r: r[1])


def _short(elements: np.ndarray) -> np.ndarray:
    return (elements >> np.uint64(32)).astype(np.uint32)


def _band_key(low: list[np.ndarray]) -> np.ndarray:
    key = np.zeros_like(low[0])
    for values in low:
        key = (key + values) * FACTOR
    return key


def scan_licenses(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, shingle: int = SHINGLE,
                  percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice in a document: ``doc_id, license, start, stop, containment``.

    ``start`` and ``stop`` are byte offsets in the UTF-8 text; ``containment``
    is the share of the template's word shingles found there, at least
    ``percent`` hundredths. Letter case and ASCII punctuation do not count. Of
    overlapping notices the one with most shingles in the text is given, so a
    whole licence counts before its first line, and the stated version before
    another. One of fewer than ``shingle`` words, such as "All rights reserved",
    counts only where no longer one lies within ``BESIDE`` words: beside a
    licence it is part of the copyright line. Documents without a notice, with an
    empty or a null text have no row; repeated rows are scanned each. The
    templates travel with the code, so their number should stay in the thousands.
    """
    ship_package(docs.sparkSession)
    notices = dict(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices, shingle, percent)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            rows = []
            for number, (text, found) in enumerate(zip(texts, index.matches(texts))):
                if found:
                    spans = _word_spans(text)
                    rows += [(number, index.names[t], spans[a][0], spans[min(b, len(spans)) - 1][1], share)
                             for t, a, b, share in found]
            number, name, start, stop, share = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(number, pa.int64())), pa.array(name, pa.string()),
                 pa.array(start, pa.int64()), pa.array(stop, pa.int64()), pa.array(share, pa.float64())],
                ["doc_id", "license", "start", "stop", "containment"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, license string, start long, stop long, containment double")


def _word_spans(text: str) -> list[tuple[int, int]]:
    return [match.span() for match in WORD.finditer(text.encode("utf-8", "surrogatepass").translate(PLAIN))]
