"""Locating the input tables of a data folder, and small helpers for any table.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Jobs take the folder as an argument and read only the columns they use;
Parquet column pruning and filter pushdown do the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_EVENTS = "game_events_raw"
FILE_DELIVERIES = "file_deliveries"
EVENT_STORE = "event_store"
CLEANING_RULES = "cleaning_rules"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_events(spark: SparkSession, data_dir: str, with_source: bool = False) -> DataFrame:
    """Raw event rows; ``source_file`` only when asked for."""
    df = load(spark, data_dir, RAW_EVENTS)
    return df if with_source else df.drop("source_file")


def number_columns(df: DataFrame) -> DataFrame:
    """``df`` with columns named by position.

    Spark resolves names without regard to case, so a table with both
    ``location`` and ``Location`` can only be taken apart by position.
    """
    return df.toDF(*[f"_{i}" for i in range(len(df.columns))])


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names; one in the warehouse if it is unset."""
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return named or context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()
