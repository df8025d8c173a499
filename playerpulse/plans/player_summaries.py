"""Active players of any span of dates, from small summaries kept per date and device.

A summary is a HyperLogLog sketch of the players that were active on one date
on one device.  Sketches of any dates and devices can be united, so questions
about long spans read a few kilobytes per date instead of all events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.plans.storage import dynamic_partition_overwrite
from playerpulse.tables import saved

#: 2^14 registers: a standard error of 0.8 %, so that 5 % is six of them.
SKETCH_SIZE = 14
ALL_DEVICES = "all"


def daily_player_summaries(events: DataFrame) -> DataFrame:
    """``event_date, device_type, players binary``: a sketch of the players of each date and device.

    Repeated rows change nothing.  The mark before the id is there because
    sketches pass over empty text, and a blank id is a player too.
    """
    player = F.concat(F.lit("#"), "player_id")
    return events.groupBy("event_date", "device_type").agg(F.hll_sketch_agg(player, SKETCH_SIZE).alias("players"))


def add_to_player_summaries(spark: SparkSession, events: DataFrame, table: str) -> DataFrame:
    """Add cleaned ``events`` to the summaries stored as ``table``, partitioned by date, and return the table.

    The table is made if there is none.  Only the dates of the events are
    rewritten, and adding the same events again changes nothing.
    """
    new = daily_player_summaries(events)
    if not spark.catalog.tableExists(table):
        new.write.format("parquet").partitionBy("event_date").saveAsTable(table)
        return spark.table(table)
    new = saved(new)
    held = spark.table(table)
    touched = held.join(new.select("event_date").distinct(), "event_date", "left_semi")
    united = saved(
        touched.select(*new.columns).unionByName(new).groupBy("event_date", "device_type").agg(F.hll_union_agg("players").alias("players"))
    )
    with dynamic_partition_overwrite(spark):
        united.select(*held.columns).write.insertInto(table, overwrite=True)
    return spark.table(table)


def active_players(summaries: DataFrame, by: Sequence[Column]) -> DataFrame:
    """``players``, the estimated number of distinct players, for each group of summaries."""
    return summaries.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("players")).cast("double").alias("players"))


def monthly_active_players(summaries: DataFrame) -> DataFrame:
    """``month, device_type, players`` for every device and for all devices together."""
    month = F.trunc("event_date", "month").alias("month")
    each = active_players(summaries, [month, F.col("device_type")])
    return each.unionByName(active_players(summaries, [month, F.lit(ALL_DEVICES).alias("device_type")]))
