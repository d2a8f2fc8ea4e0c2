"""Scanning an upload store: every file with its path, size and bytes.

Files lie in the store's folder by their own names, or small ones as rows of
packs: a file of its own takes a block of disk and an entry in every listing,
however few bytes it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_SCHEMA = T.StructType([
    T.StructField("document_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("document_type", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("stored_filename", T.StringType()), T.StructField("checksum", T.StringType()),
    T.StructField("file_size", T.LongType()), T.StructField("upload_date", T.TimestampNTZType()),
])


#: Folder of the packs in a store. A listing leaves out names that begin like this.
PACKS = "_packs"
PACKED = "relative_path string, content binary"


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def pack_uploads(files: DataFrame, store: str) -> None:
    """Add small ``files (relative_path, content)`` to the packs of the store.

    Scans read thousands of packed files at a time, so those of more than some
    64 KB should lie in the folder. A path must be in the store only once.
    """
    (files.select("relative_path", "content").write.mode("append").option("compression", "zstd")
     .parquet(f"{store.rstrip('/')}/{PACKS}"))


def scan_uploads(spark: SparkSession, store: str) -> DataFrame:
    """All files under ``store``, packed or not, as (relative_path, file_size, content).

    ``relative_path`` is the path below the store folder, which is how
    document rows name their files.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(store))
    prefix = store.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^file:", "")
    rel = F.substring_index(rel, prefix.replace("file:", ""), -1)
    loose = files.select(rel.alias("relative_path"), F.col("length").alias("file_size"), "content")
    packs = prefix + PACKS
    if not _exists(spark, packs):
        return loose
    packed = spark.read.schema(PACKED).parquet(packs)
    return loose.unionByName(packed.select(
        "relative_path", F.octet_length("content").cast("long").alias("file_size"), "content"))


def append_versions(records: DataFrame, store: str) -> None:
    """Append version metadata records to the JSON store (one object per line, in gzip files)."""
    (records.select([f.name for f in VERSION_SCHEMA.fields])
     .write.mode("append").option("ignoreNullFields", True).option("compression", "gzip").json(store))


def read_versions(spark: SparkSession, store: str) -> DataFrame:
    """Read the version store with its fixed schema; a store that does not exist yet is empty."""
    if not _exists(spark, store):
        return spark.createDataFrame([], VERSION_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).json(store)
