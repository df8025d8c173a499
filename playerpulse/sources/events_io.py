"""Reading and writing event files and tables.

Raw files are always read as text with an explicit schema built from each
file's own header; nothing is inferred, so an all-digit id stays a string
and two files with different column orders never swap values.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Sequence
from contextlib import contextmanager

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playerpulse.functions.columns import parse_event_time
from playerpulse.rules import CLEANED_COLUMNS, EVENT_COLUMNS
from playerpulse.tables import number_columns

DEFAULT_TABLE_CANDIDATES = ("events", "cleaned_events")


class SourceMissingError(FileNotFoundError):
    """The input path does not exist."""


class NoEventTableError(LookupError):
    """None of the candidate event tables exists."""


def text_schema(columns: Sequence[str] = EVENT_COLUMNS) -> StructType:
    """An all-string schema with the given column names."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, absolute and without ``..``, so that paths can be compared."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = fs.makeQualified(hpath).toUri().normalize()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def csv_reader(spark: SparkSession, schema: StructType | None = None, multi_line: bool = False,
               mode: str = "PERMISSIVE"):
    """A CSV reader configured for delivered event files.

    Doubled quotes escape quotes, surrounding whitespace is kept, and the
    header is checked against the schema by name (``enforceSchema=False``),
    so columns map by name even when files order them differently.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", mode)
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader


def list_input_files(spark: SparkSession, path: str | Sequence[str]) -> list[str]:
    """Data files under ``path`` as Spark's own file index lists them.

    Hidden and underscore-prefixed files are skipped, globs are expanded.  A
    missing path raises :class:`SourceMissingError`.
    """
    paths = [path] if isinstance(path, str) else list(path)
    for p in paths:
        if not any(ch in p for ch in "*?[") and not path_exists(spark, p):
            raise SourceMissingError(f"source does not exist: {p}")
    return sorted(spark.read.format("text").load(paths).inputFiles())


def first_record(uri: str) -> list[str]:
    """The first record of a CSV file that isn't a blank line, whatever its length; empty if there is none."""
    # Arrow knows the object store that Hadoop calls s3a or s3n as s3.
    fs, path = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    csv.field_size_limit(1 << 30)
    with fs.open_input_stream(path) as stream, io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="") as text:
        return next((record for record in csv.reader(text) if len(record) > 1 or "".join(record).strip()), [])


def _first_records(batches):
    for pdf in batches:
        yield pd.DataFrame({"path": pdf["path"], "header": [json.dumps(first_record(uri)) for uri in pdf["path"]]})


def probe_headers(spark: SparkSession, files: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """Group files by their exact header record.

    Headers are read inside executor tasks, so probing scales with the
    cluster; one record per file returns.  Files without any record are left
    out.
    """
    if not files:
        return {}
    paths = spark.createDataFrame([(f,) for f in files], "path string")
    tasks = max(1, min(len(files) // 64 + 1, spark.sparkContext.defaultParallelism * 4))
    probed = paths.repartition(tasks).mapInPandas(_first_records, "path string, header string")
    groups: dict[tuple[str, ...], list[str]] = {}
    for row in probed.collect():
        header = tuple(json.loads(row["header"]))
        if header:
            groups.setdefault(header, []).append(row["path"])
    return groups


@contextmanager
def _few_listing_tasks(spark: SparkSession):
    """Have Spark look up named files in a few tasks per core, not in one task for each file."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), spark.sparkContext.defaultParallelism * 4))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_csv_by_header(spark: SparkSession, path: str | Sequence[str], conform=None,
                       multi_line: bool = False, mode: str = "PERMISSIVE") -> DataFrame:
    """Read CSV files whose headers may differ, each by its own header.

    Files sharing a header are read together with an all-text schema of
    that header, so values always map by name and nothing is inferred.
    ``conform`` (a ``DataFrame -> DataFrame`` step such as renaming aliases)
    runs on each group before the groups are unioned by name; columns a
    group lacks are null in its rows.

    By default a record is one line, and several tasks share a large file.
    Set ``multi_line`` for files with line breaks inside quoted fields; each
    file is then read by one task.
    """
    groups = probe_headers(spark, list_input_files(spark, path))
    parts = []
    for header, files in sorted(groups.items()):
        # Read by position: names that differ only in case can't stand in one schema.
        numbered = text_schema([f"_{i}" for i in range(len(header))])
        with _few_listing_tasks(spark):
            part = csv_reader(spark, numbered, multi_line, mode).option("enforceSchema", True).csv(files).toDF(*header)
        parts.append(conform(part) if conform is not None else part)
    if not parts:
        return spark.createDataFrame([], text_schema(EVENT_COLUMNS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def read_events_csv(spark: SparkSession, path: str | Sequence[str],
                    columns: Sequence[str] = EVENT_COLUMNS, multi_line: bool = False,
                    mode: str = "PERMISSIVE") -> DataFrame:
    """Read delivered event CSV files with a header into all-text columns.

    Each file is read by its own header, so files listing the columns in
    another order still map values by name.  An empty field reads as null;
    every other value, surrounding whitespace and quotes included, reads
    back exactly.  ``multi_line`` allows quoted fields spanning lines, at the
    price of one task per file.  A missing source raises
    :class:`SourceMissingError`.
    """
    def pick(part: DataFrame) -> DataFrame:
        numbered = number_columns(part)
        place = dict(zip(reversed(part.columns), reversed(numbered.columns)))
        return numbered.select(*[
            (F.col(place[c]) if c in place else F.lit(None).cast("string")).alias(c) for c in columns
        ])

    return read_csv_by_header(spark, path, pick, multi_line, mode).select(*columns)


def write_events_csv(df: DataFrame, path: str) -> None:
    """Write events as CSV with a header, replacing earlier output.

    Values are written exactly: no trimming, doubled quotes inside quoted
    fields, an empty string as an empty field, zone-less timestamps as
    ``yyyy-MM-dd HH:mm:ss`` with a fraction only when present, dates as
    ``yyyy-MM-dd``.
    """
    out = df.select(*[
        F.col(f.name).cast("string").alias(f.name) if f.dataType.typeName() == "timestamp_ntz"
        else F.col(f.name)
        for f in df.schema.fields
    ])
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_cleaned_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read back cleaned events written by :func:`write_events_csv`."""
    raw = csv_reader(spark, text_schema(CLEANED_COLUMNS), multi_line).csv(path)
    return raw.select(
        *[F.col(c) for c in EVENT_COLUMNS if c != "event_timestamp"],
        parse_event_time(F.col("event_timestamp")).alias("event_timestamp"),
        F.col("event_date").cast("date").alias("event_date"),
        F.col("event_hour").cast("int").alias("event_hour"),
    ).select(*CLEANED_COLUMNS)


def read_event_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a stored event table as it is."""
    return spark.table(name)


def resolve_event_table(spark: SparkSession,
                        candidates: Sequence[str] = DEFAULT_TABLE_CANDIDATES) -> str:
    """Name of the first candidate table that exists in the catalog."""
    for name in candidates:
        if spark.catalog.tableExists(name):
            return name
    raise NoEventTableError(f"no event table found among: {', '.join(candidates)}")


def write_event_table(df: DataFrame, name: str, path: str | None = None,
                      partition_column: str = "event_date") -> None:
    """Store events as a table partitioned by date, replacing earlier contents.

    A rebalance hint clusters rows by date so that each task writes few
    files per date, while adaptive execution splits a heavy date over
    several tasks of the advisory size instead of sending it to one.  With
    ``path`` the table is external at that location.
    """
    writer = (
        df.hint("rebalance", partition_column)
        .write.mode("overwrite")
        .format("parquet")
        .partitionBy(partition_column)
    )
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
