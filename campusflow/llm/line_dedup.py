"""Removal of lines that many documents share, with DataFrame functions only.

Boilerplate such as menus and notices repeats line by line. Every long line
is hashed once; range partitions of the hashes, sorted by document and
position, are read as a stream that notes each line's first holder and number
of documents. What goes back to the documents is a bitmap of dropped lines,
never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.sources.store import RunOutputs, write_and_reload

#: ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD_BITS = 64


def line_keys(text: Column) -> Column:
    """The text's lines, trimmed of ASCII white space and with A-Z lower-cased."""
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.transform(F.split(folded, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with shared lines removed from ``text`` and columns ``n_lines, n_dropped``.

    A line goes when its key has at least ``min_chars`` code points and occurs
    in at least ``min_docs`` documents, unless the document has the largest id
    of all that hold it. Other lines stay as they are, joined by newlines. A
    null or empty text is one empty line; a null text stays null. Rows under
    one id count as one document; a null id is smaller than any other. Input columns called
    ``n_lines`` or ``n_dropped`` are replaced, all others stay.
    """
    out = RunOutputs(docs.sparkSession, "line_dedup")
    docs = docs.drop("n_lines", "n_dropped")
    keys = [F.coalesce(F.col(id_col).cast("long"), F.lit(-2 ** 63)).alias("doc"), F.xxhash64(text_col).alias("version")]
    lines = write_and_reload(
        docs.select(*keys, F.posexplode(line_keys(F.col(text_col))).alias("pos", "key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        out.work("lines"))
    bitmaps = _dropped_lines(lines, _shared_lines(lines, min_docs))
    text = F.col("row")[text_col]
    kept = F.when(F.col("bitmap").isNull(), text).otherwise(_kept_text(text))
    return (docs.select(F.struct(*docs.columns).alias("row"), *keys).join(bitmaps, ["doc", "version"], "left")
            .select(*((kept if name == text_col else F.col("row")[name]).alias(name) for name in docs.columns),
                    F.size(F.split(F.coalesce(text, F.lit("")), "\n", -1)).cast("long").alias("n_lines"),
                    F.coalesce("dropped", F.lit(0)).cast("long").alias("n_dropped")))


def _shared_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """Keys ``(h1, h2)`` held by enough documents, with the document that keeps them.

    Ranges are cut by key and document, so a line that a third of all
    documents hold spreads over many ranges. Each range is sorted by key,
    document and position and read as a stream, which keeps a document's first
    occurrence of a key; one row per key and range goes on.
    """
    held = ["h1", "h2", "doc"]
    stream = Window.partitionBy(*held).orderBy("pos")
    first = (lines.repartitionByRange(*held).withColumn("occurrence", F.row_number().over(stream))
             .where("occurrence = 1"))
    return (first.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("holders"), F.max("doc").alias("keeper"))
            .where(F.col("holders") >= min_docs))


def _dropped_lines(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """Per document, a sparse bitmap of its dropped lines: 64-bit words by word number."""
    bit = F.expr(f"shiftleft(1L, pos % {WORD_BITS})")
    words = (lines.join(shared, ["h1", "h2"]).where("doc <> keeper")
             .groupBy("doc", "version", F.expr(f"pos div {WORD_BITS}").alias("word")).agg(F.bit_or(bit).alias("bits")))
    return words.groupBy("doc", "version").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bitmap"),
        F.sum(F.bit_count("bits")).alias("dropped"))


def _kept_text(text: Column) -> Column:
    def stays(line: Column, pos: Column) -> Column:
        bits = F.try_element_at("bitmap", F.floor(pos / WORD_BITS).cast("long"))
        return F.coalesce(F.getbit(bits, pos % WORD_BITS), F.lit(0)) == 0

    return F.array_join(F.filter(F.split(text, "\n", -1), stays), "\n")
