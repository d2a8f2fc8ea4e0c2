"""Stretches of words that repeat with a period, found through Lyndon words.

A run is a maximal stretch of words with a smallest period that fits into it at
least twice. In one of two orders of the words, the plain or the reversed one,
the longest Lyndon word that starts at some place of a run is as long as the
run's period. The first phase of Baier's suffix sorter finds these longest
Lyndon words: it groups suffixes by the words they start with, takes the groups
from the highest to the lowest, and lets each group lengthen and split the
groups of the suffixes before it. Every Lyndon word is then a candidate period,
extended to both sides as far as words one period apart agree.

A word in a run occurs again one period away, within a stretch of half the
shortest run. Only such places are searched, which loses no run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.hashing import GOLDEN, mix
from campusflow.llm.slices import by_text_size
from campusflow.session import ship_package

MIN_WORDS = 12
RUNS = "array<struct<start:long,length:long,period:long>>"


def lyndon_lengths(symbols: np.ndarray) -> list[int]:
    """Length of the longest Lyndon word that starts at each place."""
    many = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    begins = np.flatnonzero(np.r_[True, np.diff(symbols[by_symbol]) != 0]) if many else by_symbol
    widths = np.diff(np.r_[begins, many])
    slot = np.empty(many, np.int64)
    slot[by_symbol] = np.arange(many)
    group = np.repeat(begins, widths)[slot].tolist()  # of each suffix: the first slot of its group
    width = np.zeros(many, np.int64)
    width[begins] = widths
    order, slot, width = by_symbol.tolist(), slot.tolist(), width.tolist()
    length = [1] * many
    lower = list(range(-1, many - 1))  # the nearest suffix before each one that lies in a lower group

    def split(suffixes: list[int]) -> None:
        """Move suffixes to new groups, each right above the one they come from."""
        for suffix in suffixes:
            old = group[suffix]
            width[old] -= 1
            at, last = slot[suffix], old + width[old]
            other = order[last]
            order[at], slot[other], order[last], slot[suffix] = other, at, suffix, last
        new = [group[suffix] + width[group[suffix]] for suffix in suffixes]
        for suffix, begin in zip(suffixes, new):
            group[suffix] = begin
            width[begin] += 1

    end = many
    while end:
        begin = group[order[end - 1]]
        found = []
        for suffix in sorted(order[begin:end]) if end - begin > 1 else (order[begin],):
            before = suffix - 1
            while before >= 0 and group[before] >= begin:
                before = lower[before]
            lower[suffix] = before
            if before >= 0:
                length[before] += length[suffix]
                found.append(before)
        if len(found) == 1:
            if width[group[found[0]]] > 1:
                split(found)
        elif found:
            times = Counter(found)
            for most in sorted(set(times.values()), reverse=True):
                split([suffix for suffix, n in times.items() if n == most])
        end = begin
    return length


def runs_of(symbols: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs of at least ``min_words`` symbols, by start, then period."""
    found, places = set(), np.arange(len(symbols))
    for ranks in (symbols, -symbols):
        periods = np.array(lyndon_lengths(ranks), np.int64)
        twin = places + periods
        inside = np.flatnonzero(twin < len(symbols))
        reached: dict[int, int] = {}  # end of the latest stretch of each period
        for place in inside[symbols[inside] == symbols[twin[inside]]].tolist():
            period = int(periods[place])
            if reached.get(period, 0) > place + period:
                continue
            start = place - _agreeing(symbols[:place][::-1], symbols[:place + period][::-1])
            stop = place + period + _agreeing(symbols[place:], symbols[place + period:])
            reached[period] = stop
            if stop - start >= max(2 * period, min_words):
                found.add((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading places of two arrays are equal."""
    done, step, size = 0, 32, min(len(one), len(other))
    while done < size:
        same = one[done:min(done + step, size)] == other[done:min(done + step, size)]
        if not same.all():
            return done + int(same.argmin())
        done, step = done + len(same), step * 4
    return size


def repeated_stretches(symbols: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """``start, stop`` of maximal stretches covered by strings of ``width`` symbols that their text holds twice."""
    strings = len(symbols) - width + 1
    if strings <= 0:
        return np.zeros((0, 2), np.int64)
    hashes = mix(text[:strings].astype(np.uint64))
    for step in range(width):
        hashes = hashes * GOLDEN + symbols[step:step + strings].astype(np.uint64)
    hashes = np.where(text[:strings] == text[width - 1:], mix(hashes), np.arange(strings, dtype=np.uint64))
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    starts = np.sort(order[np.r_[False, same] | np.r_[same, False]])
    starts = starts[text[starts] == text[starts + width - 1]]
    apart = (np.diff(starts) > width) | (np.diff(text[starts]) != 0)
    return np.c_[starts[np.r_[True, apart]], starts[np.r_[apart, True]] + width] if len(starts) else np.zeros((0, 2), np.int64)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    Words are separated by ASCII white space and numbered from 0; case counts.
    ``runs`` lists ``start, length, period`` of every run of at least
    ``min_words`` words, by start, then period. ``collapsed`` joins by spaces
    the words that no run covers after its first period. Texts without runs
    keep all words; null and empty texts have none. Ids may be null or
    repeated. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _collapsed(batches, min_words),
                           f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def _collapsed(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in by_text_size(batches):
        words = [(text.as_py() or "").encode().split() for text in batch.column("text")]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        numbers: dict[bytes, int] = {}
        symbols = np.fromiter((numbers.setdefault(word, len(numbers)) for part in words for word in part),
                              np.int64, sizes.sum())
        text = np.repeat(np.arange(len(words)), sizes)
        base = np.cumsum(sizes) - sizes
        runs: list[list[dict]] = [[] for _ in words]
        for start, stop in repeated_stretches(symbols, text, min_words // 2).tolist():
            row = int(text[start])
            for at, length, period in runs_of(symbols[start:stop], min_words) if stop - start >= min_words else ():
                runs[row].append({"start": start + at - int(base[row]), "length": length, "period": period})
        collapsed = []
        for part, covered in zip(words, runs):
            if covered:
                stays = np.ones(len(part), bool)
                for run in covered:
                    stays[run["start"] + run["period"]:run["start"] + run["length"]] = False
                part = [word for word, keep in zip(part, stays) if keep]
            collapsed.append(b" ".join(part))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(runs, pa.list_(pa.struct(
                [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])
