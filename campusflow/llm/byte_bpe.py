"""Byte-level BPE encoding and decoding of documents.

Texts are cut into pieces (words with a leading space, numbers, punctuation,
white space, English contractions) before any merge. The cut is found without
regular expressions: each code point has a class, each class is a transition
of a small automaton, and transitions compose associatively, so a long array
is scanned as many stretches at once. Equal pieces are merged once per worker.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from campusflow.llm.hashing import mix
from campusflow.session import ship_package

#: Endings that an apostrophe joins to itself: 's 't 'm 'd and 're 've 'll.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")

#: Symbols of the automaton. A white-space symbol is "last" when other text follows it.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, LAST_SPACE, BLANK, LAST_BLANK = range(9)
SYMBOLS = 9
#: States: what the piece in progress is made of; ENDING_n waits for n more letters of a contraction.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_SPACE, IN_BLANKS, ENDING_1, ENDING_2 = range(8)

CHUNK_CHARS = 2_000_000
MAX_CACHED_PIECES = 500_000
LONG_PIECE = 64


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at this character."""
    if symbol == LETTER and state in (ENDING_1, ENDING_2):
        return (FRESH, ENDING_1)[state == ENDING_2], False
    if symbol in (SHORT, LONG):
        if state in (IN_OTHER, AFTER_SPACE):
            return IN_OTHER, False
        return (ENDING_1, ENDING_2)[symbol == LONG], True
    if symbol in (LETTER, NUMBER, OTHER):
        inside = (IN_LETTERS, IN_NUMBERS, IN_OTHER)[symbol]
        return inside, state not in (inside, AFTER_SPACE)
    if symbol in (LAST_SPACE, LAST_BLANK):
        return (AFTER_SPACE, IN_BLANKS)[symbol == LAST_BLANK], True
    return IN_BLANKS, state != IN_BLANKS


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Next state and start flag by (state, symbol); composition and effect of transition functions.

    Symbols from ``SYMBOLS`` on are the same ones at the start of a text, which
    forget the state before them.
    """
    steps = [[_transition(FRESH if s >= SYMBOLS else q, s % SYMBOLS) for s in range(2 * SYMBOLS)] for q in range(8)]
    state = np.array([[q for q, _ in row] for row in steps], np.uint8)
    start = np.array([[b for _, b in row] for row in steps])
    start[:, SYMBOLS:] = True
    functions = [tuple(range(8))]
    numbers = {functions[0]: 0}
    compose = []
    for function in functions:  # grows until closed under composition
        row = []
        for symbol in range(2 * SYMBOLS):
            product = tuple(int(state[q, symbol]) for q in function)
            if product not in numbers:
                numbers[product] = len(functions)
                functions.append(product)
            row.append(numbers[product])
        compose.append(row)
    return state, start, np.array(compose, np.uint16), np.array(functions, np.uint8)


@cache
def _classes() -> np.ndarray:
    """Symbol of every code point, before context is taken into account.

    Letters and numbers are those of the Unicode version that the tiktoken
    library knows, so that new scripts split as they do there.
    """
    points = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single_bytes = {bytes([b]): b for b in range(256)}
    table = np.full(0x110000, OTHER, np.uint8)
    for pattern, symbol in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)):
        matcher = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(matcher.encode_ordinary(points)).decode()
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = symbol
    table[ord(" ")] = SPACE
    return table


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions at which pieces start in ``codes``, several texts end to end."""
    symbols = _classes()[codes]
    first = np.zeros(len(codes) + 3, bool)
    first[text_starts] = True
    first[len(codes):] = True
    last = ~first[1:len(codes) + 1] & ~np.isin(np.r_[symbols[1:], OTHER], (SPACE, BLANK))
    symbols = np.where(last & ((symbols == SPACE) | (symbols == BLANK)), symbols + 1, symbols)
    marks = np.flatnonzero(codes == ord("'"))
    padded = np.r_[codes, 0, 0]
    one, two = padded[marks + 1], padded[marks + 2]
    joined = ~first[marks + 1]
    short = joined & np.isin(one, [ord(c) for c in SHORT_ENDINGS])
    pairs = [(one == ord(e[0])) & (two == ord(e[1])) for e in LONG_ENDINGS]
    long = joined & ~first[marks + 2] & np.logical_or.reduce(pairs)
    symbols[marks[short]] = SHORT
    symbols[marks[long]] = LONG
    symbols[text_starts] += SYMBOLS
    return np.flatnonzero(_scan(symbols))


def _scan(symbols: np.ndarray) -> np.ndarray:
    """Start flags. Every stretch is first reduced to one function; these give each stretch its first state."""
    state, start, compose, effect = _tables()
    width = max(1, int(len(symbols) ** 0.5))
    rows = -(-len(symbols) // width)
    grid = np.zeros(rows * width, np.uint8)
    grid[:len(symbols)] = symbols
    columns = np.ascontiguousarray(grid.reshape(rows, width).T)
    whole = np.zeros(rows, np.uint16)
    for column in columns:
        whole = compose[whole, column]
    states = np.zeros(rows, np.uint8)
    for row in range(1, rows):
        states[row] = effect[whole[row - 1], states[row - 1]]
    flags = np.empty((width, rows), bool)
    for k, column in enumerate(columns):
        flags[k] = start[states, column]
        states = state[states, column]
    return flags.T.reshape(-1)[:len(symbols)]


class ByteBpe:
    """A vocabulary of byte strings by rank, as read from a ``.tiktoken`` file."""

    def __init__(self, rank_file: bytes):
        rows = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._merged: dict[int, tuple[bytes, tuple[int, ...]]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one piece: the adjacent pair of lowest rank merges first, the leftmost on ties."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        ends = list(range(1, len(piece) + 1))  # a part runs from its position to its end; 0: merged away
        before = list(range(-1, len(piece) - 1))
        queue = [(rank, i, i + 2) for i in range(len(piece) - 1)
                 if (rank := self.ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, stop = heapq.heappop(queue)
            middle = ends[i]
            if not middle or middle >= stop or ends[middle] != stop:
                continue
            ends[i], ends[middle] = stop, 0
            if stop < len(piece):
                before[stop] = i
                if (rank := self.ranks.get(piece[i:ends[stop]])) is not None:
                    heapq.heappush(queue, (rank, i, ends[stop]))
            if before[i] >= 0 and (rank := self.ranks.get(piece[before[i]:stop])) is not None:
                heapq.heappush(queue, (rank, before[i], stop))
        return tuple(self.ranks[piece[i:end]] for i, end in enumerate(ends) if end)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the position where each text's ids end."""
        joined = "".join(texts)
        if not joined:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        text_ends = np.cumsum([len(t) for t in texts])
        filled = np.diff(text_ends, prepend=0) > 0
        starts = piece_starts(codes, (text_ends - np.diff(text_ends, prepend=0))[filled])
        widths = 1 + (codes > 0x7F).astype(np.uint8) + (codes > 0x7FF) + (codes > 0xFFFF)
        offsets = np.r_[0, np.cumsum(widths, dtype=np.int64)]
        data = joined.encode()
        begin, end = offsets[starts], offsets[np.r_[starts[1:], len(codes)]]
        _, sample, piece = np.unique(slice_hashes(data, begin, end), return_index=True, return_inverse=True)
        known = [self._ids(data[b:e]) for b, e in zip(begin[sample].tolist(), end[sample].tolist())]
        counts = np.fromiter(map(len, known), np.int64, len(known))
        flat = np.fromiter(chain.from_iterable(known), np.int32, int(counts.sum()))
        first, count = (np.cumsum(counts) - counts)[piece], counts[piece]
        done = np.cumsum(count)
        ids = flat[np.repeat(first - done + count, count) + np.arange(done[-1])]
        pieces_before = np.searchsorted(starts, text_ends)
        return ids, np.r_[0, done][pieces_before]

    def _ids(self, piece: bytes) -> tuple[int, ...]:
        found = self._merged.get(piece)
        if found is None:
            if len(self._merged) >= MAX_CACHED_PIECES:
                self._merged.clear()
            found = self._merged[piece] = self.merge(piece)
        return found

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def slice_hashes(data: bytes, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of many slices of ``data``: eight bytes of every slice at a time."""
    size = end - begin
    words = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = size.astype(np.uint64)
    short = np.flatnonzero(size <= LONG_PIECE)
    for done in range(0, LONG_PIECE, 8):
        left = size[short] - done
        short, left = short[left > 0], left[left > 0]
        if not len(short):
            break
        spare = (8 * np.maximum(0, 8 - left)).astype(np.uint64)
        hashes[short] = mix(hashes[short] ^ (words[begin[short] + done] << spare)) + np.uint64(done)
    for i in np.flatnonzero(size > LONG_PIECE).tolist():
        hashes[i] = xxh3_64_intdigest(data[begin[i]:end[i]])
    return hashes


@cache
def _codec(rank_file: bytes) -> ByteBpe:
    """The codec of a rank file, built once per worker."""
    return ByteBpe(rank_file)


def encode_documents(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, token_ids`` for every row; a null or empty text has no tokens.

    ``rank_path`` names a ``.tiktoken`` file that the driver can read; its
    bytes, whose size the vocabulary bounds, go to the executors by broadcast.
    Strings that look like special tokens are ordinary text.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for part in _by_size(batch):
                ids, ends = codec.encode([text or "" for text in part.column(1).to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "token_ids"])

    rows = docs.selectExpr(f"cast(`{id_col}` as long) as doc_id", f"`{text_col}` as text")
    return rows.mapInArrow(run, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``encoded`` with the bytes its ``token_ids`` stand for, as ``decoded``."""
    with open(rank_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            texts = [codec.decode(ids.as_py() or []) for ids in batch.column("token_ids")]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, decoded binary")


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ``CHUNK_CHARS`` bytes of text; a longer text makes a slice of its own."""
    sizes = np.fromiter((len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(1)), np.int64, len(batch))
    part = np.cumsum(sizes) // CHUNK_CHARS
    cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(batch)]
    for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        yield batch.slice(begin, end - begin)
