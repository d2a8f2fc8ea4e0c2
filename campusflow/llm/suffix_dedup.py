"""Removal of long byte strings that occur more than once, with an index of suffix arrays.

A full suffix array holds an entry per byte. Here only chosen suffixes are
kept: of every window as long as the shortest match, the one whose prefix has
the smallest hash. Equal windows choose alike, so no match can be missed, and
about one suffix in a hundred remains. Every batch of documents gets its own
array, sorted by prefix and scanned against those before it, so the strings
that it repeats are known as it arrives. Arrays of equal size are merged, so
their number grows with the logarithm of the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.hashing import GOLDEN, mix
from campusflow.session import ship_package
from campusflow.sources.store import RunOutputs, write_and_reload

MATCH_BYTES = 400
ENTRY = "doc_id long, version long, prefix long, content long, place int, first int, last int"
#: Suffixes of equal prefix go by what their windows hold, then by place.
ORDER = ["prefix", "content", "doc_id", "place"]


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


@cache
def _powers(base: int, exponent: int) -> np.ndarray:
    """``base`` to the powers 0 to 2^exponent - 1, modulo 2^64."""
    out = np.ones(1, np.uint64)
    for _ in range(exponent):
        out = np.concatenate([out, out * np.uint64(base)])
        base = base * base % 2 ** 64
    return out


class RollingHash:
    """Hashes of any byte ranges of a text, from sums over its prefixes."""

    BASE = int(GOLDEN)

    def __init__(self, data: bytes):
        size = len(data)
        exponent = max(12, size.bit_length())
        self.down = _powers(pow(self.BASE, -1, 2 ** 64), exponent)
        self.sums = np.zeros(size + 1, np.uint64)
        values = _byte_values()[np.frombuffer(data, np.uint8)] * _powers(self.BASE, exponent)[:size]
        np.cumsum(values, out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.down[start] + (stop - start).astype(np.uint64))


def _extreme(pick, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest value of every ``width`` neighbours, by doubling."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def chosen_suffixes(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """``prefix, content, place, first, last`` of the suffixes that a text's windows choose.

    Windows of ``length`` bytes starting from ``first`` to ``last`` choose the
    suffix at ``place``, the leftmost of smallest hash. ``prefix`` hashes the
    first half window of that suffix, ``content`` all that those windows cover.
    """
    half = length // 2
    windows = len(data) - length + 1
    if windows <= 0:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    rolling = RollingHash(data)
    starts = np.arange(len(data) - half + 1)
    hashes = rolling.of(starts, starts + half)
    order = (hashes >> np.uint64(32)).astype(np.uint32)
    reach = length - half + 1
    least = _extreme(np.minimum, order, reach)
    edge = np.zeros(reach - 1, np.uint32)
    chosen = np.flatnonzero(order == _extreme(np.maximum, np.concatenate([edge, least, edge]), reach))
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    if len(chosen) == len(first):
        place = chosen
    else:  # the text repeats itself within a window: look every window's suffix up
        ranked = np.sort(order[chosen].astype(np.uint64) << np.uint64(32) | chosen.astype(np.uint64))
        wanted = least.astype(np.uint64) << np.uint64(32) | np.arange(windows, dtype=np.uint64)
        found = (ranked[np.searchsorted(ranked, wanted)] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        place = found[first]
    last = np.r_[first[1:], windows] - 1
    content = mix(rolling.of(first, last + length) + (place - first).astype(np.uint64) * GOLDEN)
    return hashes[place], content, place, first, last


class SuffixArrayIndex:
    """Arrays of chosen suffixes in order of their prefixes; two of equal size become one of twice the size.

    A new array consists of sorted runs, one from each task that read the
    documents; a merged one is in order throughout. Merges wait until the next
    batch comes.
    """

    def __init__(self, out: RunOutputs, length: int):
        self.out, self.length = out, length
        self.levels: list[tuple[int, DataFrame]] = []
        self.steps = 0

    def add(self, batch: DataFrame) -> DataFrame:
        """Index ``doc_id, version, text`` rows; returns each prefix that they share among them or with rows before."""
        self._merge_equal_levels()
        self.steps += 1
        length = self.length
        entries = batch.mapInArrow(lambda rows: _entries(rows, length), ENTRY)
        fresh = write_and_reload(entries.sortWithinPartitions(*ORDER), self._work("array"))
        prefixes = write_and_reload(fresh.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")), self._work("prefixes"))
        shared = prefixes.where("n > 1").select("prefix")
        for _, level in self.levels:
            shared = shared.union(prefixes.select("prefix").join(level.select("prefix").distinct(), "prefix"))
        shared = write_and_reload(shared.distinct(), self._work("shared"))
        self.levels.append((1, fresh))
        return shared

    def _merge_equal_levels(self) -> None:
        """A prefix with very many suffixes spreads over several ranges."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, one), (_, other) = self.levels.pop(), self.levels.pop()
            merged = one.unionByName(other).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
            self.levels.append((2 * size, write_and_reload(merged, self._work(f"level-{2 * size}"))))

    def entries(self, prefixes: DataFrame) -> DataFrame:
        """All suffixes with one of the given prefixes."""
        return reduce(DataFrame.unionByName, [level.join(prefixes, "prefix") for _, level in self.levels])

    def _work(self, name: str) -> str:
        return self.out.work(f"{name}-{self.steps}")


def with_twin(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` another row has too: equal neighbours of a sorted scan, whatever their number."""
    place = rows.columns.index(key)
    return (rows.repartition(key).sortWithinPartitions(key)
            .mapInArrow(lambda batches: _twins(batches, place), rows.schema))


def _twins(batches: Iterator[pa.RecordBatch], place: int) -> Iterator[pa.RecordBatch]:
    held, before = None, None  # the last row waits for its successor
    for batch in batches:
        if not len(batch):
            continue
        table = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        keys = table.column(place).to_numpy()
        same = keys[1:] == keys[:-1]
        keep = np.r_[before is not None and keys[0] == before, same]
        keep[:-1] |= same
        if len(keys) > 1:
            before = keys[-2]
        yield table.slice(0, len(keys) - 1).filter(pa.array(keep[:-1]))
        held = table.slice(len(keys) - 1)
    if held is not None and before is not None and held.column(place)[0].as_py() == before:
        yield held


def _entries(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [chosen_suffixes(text.as_py().encode(), length) for text in batch.column("text")]
        rows = np.repeat(np.arange(len(found)), [len(entry[0]) for entry in found])
        prefix, content, place, first, last = (np.concatenate(part) for part in zip(*found)) if found else [rows] * 5
        keys = [batch.column(name).take(pa.array(rows)) for name in ("doc_id", "version")]
        yield pa.RecordBatch.from_arrays(
            [*keys, pa.array(prefix.view(np.int64)), pa.array(content.view(np.int64)),
             *(pa.array(part.astype(np.int32)) for part in (place, first, last))],
            ["doc_id", "version", "prefix", "content", "place", "first", "last"])


def remove_repeats(docs: DataFrame, length: int = MATCH_BYTES, batches: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """What remains of every document without the byte strings that occur elsewhere.

    A byte goes when a string of ``length`` bytes covers it that also starts at
    another place, in the same document or another; matches never cross
    documents, and all copies go. Returns ``doc_id, n_bytes, n_removed, spans,
    kept``: ``spans`` lists the removed stretches as ``start, stop``, and
    ``kept`` holds the remaining bytes, which may cut characters in two. A null
    text is an empty one. Equal rows are copies of each other.
    """
    ship_package(docs.sparkSession)
    out = RunOutputs(docs.sparkSession, "suffix_dedup")
    missing = F.lit(-2 ** 63)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), missing).alias("doc_id"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("version"), "text")
    index = SuffixArrayIndex(out, length)
    shared = [index.add(texts.where(F.pmod("version", F.lit(batches)) == batch)) for batch in range(batches)]
    shared = write_and_reload(index.entries(reduce(DataFrame.union, shared).distinct()), out.work("repeated"))
    spans = _repeated_stretches(texts, shared, length)
    by_text = spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    kept = texts.join(by_text, ["doc_id", "version"], "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, spans array<struct<start:int,stop:int>>, kept binary")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != missing, F.col("doc_id")))


def _repeated_stretches(texts: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """``doc_id, version, start, stop`` of repeated stretches.

    Entries with equal content are repeated as a whole. Where contents differ
    though the prefix is shared, a match begins or ends nearby: one text of
    each content is read again, and its windows are compared one by one.
    """
    place = F.struct("doc_id", "version", "place", "first", "last")
    contents = shared.groupBy("prefix", "content").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("at"))
    whole = (shared.join(contents.where("n > 1").select("prefix", "content"), ["prefix", "content"])
             .select("doc_id", "version", F.col("first").alias("start"), (F.col("last") + length).alias("stop")))
    mixed = contents.groupBy("prefix").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("prefix")
    edges = (contents.join(mixed, "prefix").select("at.*", (F.col("n") == 1).alias("alone"))
             .groupBy("doc_id", "version").agg(F.collect_set(F.struct("place", "first", "last", "alone")).alias("edges")))
    windows = texts.join(edges, ["doc_id", "version"]).select("doc_id", "version", "text", "edges").mapInArrow(
        lambda rows: _windows(rows, length), "window long, doc_id long, version long, start int, alone boolean")
    parts = with_twin(windows, "window").where("alone").select(
        "doc_id", "version", "start", (F.col("start") + length).alias("stop"))
    return whole.unionByName(parts)


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows of the given entries, told apart by where in them the chosen suffix starts."""
    for batch in batches:
        for row, (text, edges) in enumerate(zip(batch.column("text"), batch.column("edges"))):
            rolling = RollingHash(text.as_py().encode())
            edge = edges.values.flatten()
            place, first, last = (np.asarray(edge[k]).astype(np.int64) for k in range(3))
            many = last - first + 1
            start = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
            offset = (np.repeat(place, many) - start).astype(np.uint64)
            window = mix(rolling.of(start, start + length) + offset * GOLDEN)
            keys = [pa.array(np.full(len(start), batch.column(name)[row].as_py(), np.int64))
                    for name in ("doc_id", "version")]
            alone = np.repeat(edge[3].to_numpy(zero_copy_only=False), many)
            yield pa.RecordBatch.from_arrays(
                [pa.array(window.view(np.int64)), *keys, pa.array(start.astype(np.int32)), pa.array(alone)],
                ["window", "doc_id", "version", "start", "alone"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for text, found in zip(batch.column("text"), batch.column("spans")):
            data = text.as_py().encode()
            merged: list[list[int]] = []
            for start, stop in sorted((span["start"], span["stop"]) for span in found.as_py() or []):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], stop)
                else:
                    merged.append([start, stop])
            begins = [0, *(stop for _, stop in merged)]
            rest = b"".join(data[b:e] for b, e in zip(begins, [*(start for start, _ in merged), len(data)]))
            sizes.append(len(data))
            removed.append(len(data) - len(rest))
            spans.append([{"start": start, "stop": stop} for start, stop in merged])
            kept.append(rest)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "spans", "kept"])
