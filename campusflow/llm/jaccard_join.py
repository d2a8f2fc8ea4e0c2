"""Similarity self-join of documents on word shingles, with PartEnum signatures.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. Sets of similar size share a band. Within a band, linked sets
differ in at most ``k`` elements, so when the hashed element domain is cut
into ``k / 2 + 2`` partitions, at least two partitions differ in at most one
element. Each partition has three cells; leaving out one cell at a time gives
three signatures, one of which both sets must share. Where the cells left are
empty, a fixed share of all sets would have that signature, so it only counts
together with a second empty one. No link can be missed, and no pair without a
shared signature is ever compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from campusflow.llm.hashing import GOLDEN, mix, shingle_set
from campusflow.llm.slices import by_text_size
from campusflow.operators.components import connected_components
from campusflow.session import ship_package
from campusflow.sources.store import RunOutputs, write_and_reload

#: Ratio between the largest and the smallest set of a band.
BAND_RATIO = 1.4
#: Most elements by which linked sets differ in the stretch of partitions where they differ least.
MOST_APART = 32
#: Members of a signature group that one block holds; larger groups are compared block by block.
BLOCK = 512
#: Sets a task remembers, so that a text copied many times sends its signatures once per task.
MAX_REMEMBERED = 200_000


def allowed_difference(total: np.ndarray | int, percent: int):
    """Most elements by which two linked sets differ whose sizes add up to ``total``."""
    return total - 2 * (-(-percent * total // (100 + percent)))


def band_of(size: int, ratio: float = BAND_RATIO) -> tuple[int, int, int]:
    """Number, smallest and largest set size of the band that holds ``size``."""
    number, low = 0, 1
    while True:
        high = max(low, int(low * ratio))
        if size <= high:
            return number, low, high
        number, low = number + 1, high + 1


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set in its own band, and in every further one where a larger partner may lie."""
    number, _, high = band_of(len(elements))
    out = [_band_signatures(elements, number, high, percent)]
    while 100 * len(elements) >= percent * (high + 1):
        number, _, high = band_of(high + 1)
        out.append(_band_signatures(elements, number, high, percent))
    return np.concatenate(out)


def _band_signatures(elements: np.ndarray, number: int, high: int, percent: int) -> np.ndarray:
    """Signatures of a set in one band. Empty ones count in twos, within stretches of the partitions.

    Linked sets differ in at most ``MOST_APART`` elements in one stretch at
    least, and in at most one element in two partitions of it.
    """
    differ = 2 * high * (100 - percent) // (100 + percent)
    spread = mix(elements + mix(np.array([number], np.uint64)))
    if not differ:  # only equal sets link
        return mix(spread.sum(keepdims=True, dtype=np.uint64) + np.uint64(number))
    stretches = differ // (MOST_APART + 1) + 1
    width = 3 * (differ // stretches // 2 + 2)
    cell = ((spread >> np.uint64(20)) % np.uint64(stretches * width)).astype(np.int64)
    sums, held = np.zeros(stretches * width, np.uint64), np.bincount(cell, minlength=stretches * width)
    np.add.at(sums, cell, spread)
    rest, left = (np.repeat(x.reshape(-1, 3).sum(axis=1, dtype=x.dtype), 3) - x for x in (sums, held))
    place = np.arange(len(sums), dtype=np.uint64) * GOLDEN + np.uint64(number)
    signed = mix(rest + mix(place))
    out, empty = [signed[left > 0]], np.flatnonzero(left == 0)
    for step in range(1, len(empty)):
        one, other = empty[:-step], empty[step:]
        near = one // width == other // width
        if not near.any():
            break
        near &= one // 3 != other // 3
        out.append(mix(signed[one[near]] * GOLDEN + signed[other[near]]))
    return np.concatenate(out)


def parity_sketch(elements: np.ndarray, percent: int) -> bytes:
    """Parities of the element counts in 2^n buckets.

    Two sketches differ in at most as many bits as the sets differ in
    elements. A sketch folds onto a smaller one by xor of its halves.
    """
    differ = max(8, 2 * len(elements) * (100 - percent) // (100 + percent))
    bits = 1 << (8 * differ - 1).bit_length()
    odd = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def sketch_distance(one: np.ndarray, other: np.ndarray) -> int:
    if len(one) < len(other):
        one, other = other, one
    while len(one) > len(other):
        half = len(one) // 2
        one = one[:half] ^ one[half:]
    return int(np.bitwise_count(one ^ other).sum())


def link_documents(docs: DataFrame, shingle: int = 5, percent: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shingle count and component of every document.

    Returns ``doc_id, n_shingles, component_id``, one row per input row. Links
    need ``100 * intersection >= percent * union``; ``component_id`` is the
    smallest id reachable by links. A document without words (or with null
    text) has no shingles and is linked with nothing. Rows repeated under one
    id are copies of each other. Rows whose id is null stay on their own unless
    their text links them. Other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    spark = docs.sparkSession
    ship_package(spark)
    out = RunOutputs(spark, "jaccard_join")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("version"))
    sets = write_and_reload(texts.mapInArrow(
        lambda batches: _describe(batches, shingle, percent),
        "doc_id long, version long, n_shingles long, set_id long, sketch binary, signatures array<long>"), out.work("sets"))

    blocks = write_and_reload(_signature_blocks(sets), out.work("blocks"))
    first = write_and_reload(_passing_pairs(_block_pairs(blocks, "x.block = 0"), sets, None, percent), out.work("first-pairs"))
    linked = _verified(texts, sets, first, shingle, percent, out, "first")
    labels = write_and_reload(connected_components(linked, out, "first-components"), out.work("first-labels"))
    groups = write_and_reload(_block_pairs(_undecided(blocks, labels), "x.block < y.block"), out.work("groups"))
    rest = write_and_reload(_passing_pairs(groups, sets, labels, percent).join(first, ["a", "b"], "left_anti"),
                            out.work("rest-pairs"))
    if not rest.isEmpty():
        more = _verified(texts, sets, rest, shingle, percent, out, "rest")
        if not more.isEmpty():
            labels = connected_components(linked.unionByName(more), out, "components")

    members = sets.select("doc_id", "n_shingles", "set_id").join(
        labels.select(F.col("id").alias("set_id"), "component"), "set_id", "left")
    members = members.withColumn("component", F.coalesce("component", "set_id"))
    smallest = members.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (members.join(smallest, "component", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def _describe(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Per document: size and hash of its set; for a set new to this task also sketch and signatures."""
    seen: set[int] = set()
    for batch in by_text_size(batches):
        sizes, ids, sketches, signed = [], [], [], []
        for text in batch.column(1):
            elements = shingle_set(text.as_py(), shingle)
            set_id = xxh3_64_intdigest(elements.tobytes()) - (1 << 63)
            sizes.append(len(elements))
            ids.append(set_id)
            if len(elements) and set_id not in seen:
                if len(seen) >= MAX_REMEMBERED:
                    seen.clear()
                seen.add(set_id)
                sketches.append(parity_sketch(elements, percent))
                signed.append(signatures(elements, percent).view(np.int64))
            else:
                sketches.append(None)
                signed.append(None)
        ends = np.cumsum([0, *(0 if s is None else len(s) for s in signed)])
        flat = np.concatenate([s for s in signed if s is not None] or [np.zeros(0, np.int64)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
             pa.array(sketches, pa.binary()), lists],
            ["doc_id", "version", "n_shingles", "set_id", "sketch", "signatures"])


def _signature_blocks(sets: DataFrame) -> DataFrame:
    """``signature, block, members`` of the sets that share a signature with another.

    Only ids travel here, and the sorted rows of a signature are read as a stream.
    """
    rows = sets.select(F.explode("signatures").alias("signature"), "set_id")
    return (rows.repartition("signature").sortWithinPartitions("signature", "set_id")
            .mapInArrow(_blocks, "signature long, block int, members array<long>"))


def _block_pairs(blocks: DataFrame, chosen: str) -> DataFrame:
    """Distinct groups to compare: each block on its own, and the ``chosen`` pairs of blocks ``(one, other)``.

    At first, all blocks of a signature meet only its first block, so that many
    near copies are linked by as many comparisons as there are blocks.
    """
    alone = blocks.where("size(members) > 1").select(
        F.col("members").alias("one"), F.lit(None).cast("array<long>").alias("other"))
    large = blocks.where(f"block > 0 or size(members) = {BLOCK}")
    pairs = large.alias("x").join(large.alias("y"), "signature").where("x.block < y.block").where(chosen).select(
        F.col("x.members").alias("one"), F.col("y.members").alias("other"))
    return alone.unionByName(pairs).dropDuplicates(["one", "other"])


def _undecided(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """Blocks of the signatures whose sets are not all in one component yet."""
    members = blocks.select("signature", F.explode("members").alias("set_id")).join(
        labels.select(F.col("id").alias("set_id"), "component"), "set_id", "left")
    component = F.coalesce("component", "set_id")
    mixed = members.groupBy("signature").agg(F.min(component).alias("lo"), F.max(component).alias("hi")).where("lo <> hi")
    return blocks.join(mixed.select("signature"), "signature", "left_semi")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted rows of each signature into blocks of distinct ids; single ids yield nothing."""
    carried = np.zeros(0, np.int64), np.zeros(0, np.int64)
    current, number = None, 0

    def cut(keys, ids, last):
        nonlocal current, number
        rows = []
        if len(keys):
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[starts[1:], len(keys)]
            several = (ends - starts > 1) | (keys[starts] == current if current is not None else False)
            for s, e in zip(starts[several].tolist(), ends[several].tolist()):
                if keys[s] != current:
                    current, number = keys[s], 0
                for at in range(s, e, BLOCK):
                    if number or e - s > 1:
                        rows.append((int(keys[s]), number, ids[at:min(e, at + BLOCK)]))
                        number += 1
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
             pa.array([r[2] for r in rows], pa.list_(pa.int64()))], ["signature", "block", "members"])

    for batch in batches:
        keys = np.concatenate([carried[0], batch.column(0).to_numpy()])
        ids = np.concatenate([carried[1], batch.column(1).to_numpy()])
        if not len(keys):
            continue
        new = np.r_[True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])]
        keys, ids = keys[new], ids[new]
        tail = int(np.searchsorted(keys, keys[-1]))
        done = tail + (len(keys) - tail - 1) // BLOCK * BLOCK  # a long run leaves in whole blocks
        yield cut(keys[:done], ids[:done], False)
        carried = keys[done:], ids[done:]
    yield cut(*carried, True)


def _passing_pairs(groups: DataFrame, sets: DataFrame, labels: DataFrame | None, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of a group that their sketches cannot rule out.

    Without labels, each set is paired with the first set before it that
    passes, which keeps the output linear. With labels, every passing pair
    between different components comes out.
    """
    known = (sets.where("sketch is not null").groupBy("set_id")
             .agg(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")))
    if labels is None:
        known = known.withColumn("component", F.lit(None).cast("long"))
    else:
        known = known.join(labels.select(F.col("id").alias("set_id"), "component"), "set_id", "left")
        known = known.withColumn("component", F.coalesce("component", "set_id"))
    keyed = groups.withColumn("grp", F.xxhash64("one", "other"))
    members = keyed.select("grp", F.lit(0).alias("side"), F.explode("one").alias("set_id")).union(
        keyed.select("grp", F.lit(1).alias("side"), F.explode("other").alias("set_id")))
    rows = members.join(known, "set_id").select("grp", "side", "set_id", "n", "sketch", "component")
    every = labels is not None
    return (rows.repartition("grp").sortWithinPartitions("grp", "side", "set_id")
            .mapInArrow(lambda batches: _compare(batches, percent, every), "a long, b long").distinct())


def _compare(batches: Iterator[pa.RecordBatch], percent: int, every: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of the same group (two blocks at most) whose sketches differ in no more bits than links may.

    Most groups have a few sets only, so the sorted rows are read many groups
    at a time; the last group of a batch waits for the rest of its rows.
    """
    def pairs(rows: pa.Table) -> pa.RecordBatch:
        groups = rows["grp"].to_numpy()
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        ends = np.r_[starts[1:], len(groups)]
        several = ends - starts > 1
        sides, ids, sizes, component = (rows[c].to_pylist() for c in ("side", "set_id", "n", "component"))
        sketches = [np.frombuffer(x.as_buffer(), np.uint8) for x in rows["sketch"]]
        a, b = [], []
        for start, end in zip(starts[several].tolist(), ends[several].tolist()):
            two = sides[end - 1] == 1
            for i in range(start + 1, end):
                for j in range(start, i):
                    if two and sides[i] == sides[j] or every and component[i] == component[j]:
                        continue
                    most = allowed_difference(sizes[i] + sizes[j], percent)
                    if abs(sizes[i] - sizes[j]) <= most and sketch_distance(sketches[i], sketches[j]) <= most:
                        a.append(min(ids[i], ids[j]))
                        b.append(max(ids[i], ids[j]))
                        if not every:
                            break
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if waiting is not None:
            rows = pa.concat_tables([waiting, rows])
        if not len(rows):
            continue
        groups = rows["grp"].to_numpy()
        last = len(groups) - int(np.argmax(groups[::-1] != groups[-1])) if groups[0] != groups[-1] else 0
        if last:
            yield pairs(rows.slice(0, last))
        waiting = rows.slice(last)
    if waiting is not None:
        yield pairs(waiting)


def _verified(texts: DataFrame, sets: DataFrame, pairs: DataFrame, shingle: int, percent: int,
              out: RunOutputs, name: str) -> DataFrame:
    """The pairs that link, decided on their full shingle sets.

    A set is made again from one text that has it, found by id and text hash:
    ids may be null or stand for several texts.
    """
    ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    holders = (sets.where("sketch is not null").join(ends, "set_id").groupBy("set_id")
               .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")).alias("holder")))
    same = (texts["version"] == F.col("holder.version")) & texts["doc_id"].eqNullSafe(F.col("holder.doc_id"))
    full = write_and_reload(
        texts.join(holders, same).select("set_id", "text").mapInArrow(
            lambda batches: _full_sets(batches, shingle), "set_id long, elements binary")
        .dropDuplicates(["set_id"]), out.work(f"{name}-elements"))
    sides = (pairs.join(full.select(F.col("set_id").alias("a"), F.col("elements").alias("x")), "a")
             .join(full.select(F.col("set_id").alias("b"), F.col("elements").alias("y")), "b")
             .select("a", "b", "x", "y"))
    return write_and_reload(sides.mapInArrow(lambda batches: _linked(batches, percent), "a long, b long"),
                            out.work(f"{name}-links"))


def _full_sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in by_text_size(batches):
        sets = [shingle_set(text.as_py(), shingle).tobytes() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["set_id", "elements"])


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in by_text_size(batches, "x"):
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
