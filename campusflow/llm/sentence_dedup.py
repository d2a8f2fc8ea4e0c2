"""Removal of passages that an earlier document holds, by runs of sentences.

For every sentence, the shortest runs are hashed that start or end with it and
have enough sentences and words, so that the runs inside a passage cover all of
it; a long sentence is a run of its own as well. Equal runs meet in one global
join. The first holder of a run keeps it; everywhere else the sentences it
covers go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from campusflow.llm.hashing import GOLDEN, mix
from campusflow.llm.slices import by_text_size
from campusflow.session import ship_package
from campusflow.sources.store import RunOutputs, write_and_reload

RUN_SENTENCES = 2
RUN_WORDS = 20
#: Words that make a single sentence a passage.
ALONE_WORDS = 50
#: A sentence ends with its closing marks and the white space after them, or with a line.
SENTENCE_END = re.compile(r"[.!?]+\s+|\n\s*")


def split_sentences(text: str) -> list[str]:
    """Sentences with the white space after them, so that joining them gives the text again."""
    ends = [0, *(match.end() for match in SENTENCE_END.finditer(text))]
    if ends[-1] < len(text):
        ends.append(len(text))
    return [text[start:stop] for start, stop in zip(ends, ends[1:])]


def sentence_runs(texts: list[str], sentences: int, words: int, alone: int) -> tuple[np.ndarray, ...]:
    """``text number, run hash, first sentence, end`` of every run in ``texts``.

    A text shorter than a run is a run as a whole if it has enough words. A
    sentence of at least ``alone`` words is also a run of its own.
    """
    parts = [split_sentences(text) for text in texts]
    counts = np.array([len(part) for part in parts], np.int64)
    flat = [sentence.split() for part in parts for sentence in part]
    hashes = np.fromiter((xxh3_64_intdigest(" ".join(s)) for s in flat), np.uint64, len(flat))
    sizes = np.fromiter(map(len, flat), np.int64, len(flat))
    number = np.repeat(np.arange(len(texts)), counts)
    last = np.cumsum(counts)
    limit, base = last[number], (last - counts)[number]
    needed = np.minimum(sentences, counts)[number]
    before = np.concatenate([[0], np.cumsum(sizes)])  # words before each sentence
    place = np.arange(len(flat))
    stop = np.maximum(place + needed, np.searchsorted(before, before[:-1] + words))
    long = np.flatnonzero(sizes >= alone)
    start = np.minimum(place + 1 - needed, np.searchsorted(before, before[1:] - words, "right") - 1)
    runs = [(place[stop <= limit], stop[stop <= limit]), (start[start >= base], place[start >= base] + 1), (long, long + 1)]
    start, stop = _distinct(runs, len(flat) + 1)
    run, length = mix(hashes[start]), stop - start
    for step in range(1, length.max(initial=0)):
        longer = np.flatnonzero(length > step)
        run[longer] = mix(run[longer] * GOLDEN + hashes[start[longer] + step])
    return number[start], run, start - base[start], stop - base[start]


def _distinct(runs: list[tuple[np.ndarray, np.ndarray]], places: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all ``runs``, each pair once."""
    return np.divmod(np.unique(np.concatenate([start * places + stop for start, stop in runs])), places)


def drop_repeated_passages(docs: DataFrame, sentences: int = RUN_SENTENCES, words: int = RUN_WORDS,
                           id_col: str = "doc_id", text_col: str = "text", alone: int = ALONE_WORDS) -> DataFrame:
    """``docs`` without the passages that occur before, with ``n_sentences, n_removed``.

    A passage has at least ``sentences`` sentences and ``words`` words, or is
    one sentence of at least ``alone`` words. Runs count as equal when their
    words are, whatever the white space between them. The first occurrence by
    id, then by position, stays. A document that only repeats others ends up
    empty. A null text stays null and has no sentences. A null id comes before
    all others; rows equal in id and text are one document and get one result.
    Columns called ``n_sentences`` or ``n_removed`` are replaced, all others
    stay.
    """
    ship_package(docs.sparkSession)
    out = RunOutputs(docs.sparkSession, "sentence_dedup")
    docs = docs.drop("n_sentences", "n_removed")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(-2 ** 63)).alias("doc"),
                        F.xxhash64(text_col).alias("version"))
    texts = keyed.select("doc", "version", F.coalesce(F.col("row")[text_col], F.lit("")).alias("text"))
    runs = write_and_reload(
        texts.mapInArrow(lambda batches: _runs(batches, sentences, words, alone),
                         "doc long, version long, run long, start int, stop int"), out.work("runs"))
    place = F.struct("doc", "version", "start")
    repeated = write_and_reload(
        runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
        .where("n > 1").select("run", "first"), out.work("repeated"))
    covered = (runs.join(repeated, "run").where(place != F.col("first"))
               .groupBy("doc", "version").agg(F.collect_list(F.struct("start", "stop")).alias("covered")))
    unused = "_".join(["covered", *docs.columns])  # longer than any name in the input
    joined = keyed.join(covered, ["doc", "version"], "left").select("row.*", F.col("covered").alias(unused))
    where = docs.columns.index(text_col)
    schema = docs.select("*", F.lit(0).cast("long").alias("n_sentences"), F.lit(0).cast("long").alias("n_removed")).schema
    return joined.mapInArrow(lambda batches: _without(batches, where), schema)


def _runs(batches: Iterator[pa.RecordBatch], sentences: int, words: int, alone: int) -> Iterator[pa.RecordBatch]:
    for batch in by_text_size(batches):
        number, run, start, stop = sentence_runs(batch.column("text").to_pylist(), sentences, words, alone)
        rows = pa.array(number)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(run.view(np.int64)),
             pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))],
            ["doc", "version", "run", "start", "stop"])


def _without(batches: Iterator[pa.RecordBatch], where: int) -> Iterator[pa.RecordBatch]:
    for batch in by_text_size(batches, where):
        texts, counts, removed = [], [], []
        for text, covered in zip(batch.column(where).to_pylist(), batch.columns[-1]):
            parts = split_sentences(text or "")
            keep = np.ones(len(parts), bool)
            if covered.is_valid:
                change = np.zeros(len(parts) + 1, np.int64)
                starts, stops = (field.to_numpy() for field in covered.values.flatten())
                np.add.at(change, starts, 1)
                np.add.at(change, stops, -1)
                keep = np.cumsum(change)[:-1] == 0
                text = "".join(part for part, stays in zip(parts, keep) if stays)
            texts.append(text)
            counts.append(len(parts))
            removed.append(int((~keep).sum()))
        columns = batch.columns[:-1]
        columns[where] = pa.array(texts, columns[where].type)
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                         [*batch.schema.names[:-1], "n_sentences", "n_removed"])
