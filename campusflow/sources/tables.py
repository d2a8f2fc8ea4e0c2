"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from campusflow.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def arrival_path(root: str, name: str) -> str:
    """Path under which a stream finds the files of one stored table, be it a single file or a folder of parts.

    Streams take only folders or patterns, so the name stands in a pattern that nothing else matches.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table under ``root`` with its declared schema.

    Parquet scans prune columns and push filters down, so callers simply
    select and filter what they need.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).students`` scans students.parquet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def _all_null(columns: list[str]) -> Column:
    return reduce(and_, [F.col(c).isNull() for c in columns])


def _json_records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Records of a JSON export, with the source text of those that break the table's schema in ``record``."""
    schema = StructType([*SCHEMAS[name].fields, StructField("record", StringType())])
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    first = spark.read.text(path).where(F.col("value").rlike(r"\S")).first()
    array = first is not None and first.value.lstrip("\ufeff \t").startswith("[")
    return (spark.read.schema(schema).option("multiLine", array).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "record").json(path))


def read_json_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table exported as JSON with the table's declared schema.

    The file holds one record per line, or one array of records over any
    number of lines; its first character tells which. A missing or unreadable
    file yields an empty table with that schema, so a job that reads an
    optional export (such as an FAQ file) still runs. A value of the wrong type
    is null and its record stays; ``broken_json_records`` lists such records.
    """
    records = _json_records(spark, path, name)
    fields = [c for c in records.columns if c != "record"]
    return records.where(F.col("record").isNull() | ~_all_null(fields)).select(fields)


def broken_json_records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """What a JSON export holds beside well-typed records: the fields that could be read, and the source ``record``.

    In a file with one array, ``record`` is the text of the whole array.
    """
    return _json_records(spark, path, name).where(F.col("record").isNotNull())
