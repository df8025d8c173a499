"""Order-dependent steps over each player's event history.

Numbering a player's events, splitting them into sessions and giving the
whole log gap-free ids all need the events in time order.  A plain window
partitioned by player would send a hot account's entire history to one
task.  Here the log is range-partitioned by player *and* time, so a busy
player's history lies in as many partitions as its size asks for.  Rows are
numbered inside each partition, and a summary with one row per partition and
player carries the running offsets.

The ordered log is kept in the checkpoint folder: events are computed once
for all steps, and later steps see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playerpulse.functions.columns import MICROS_PER_MINUTE, micros_between, minutes_between, seconds_text
from playerpulse.tables import saved

SEQUENCE_TIES = ("event_id", "event_type", "event_details", "device_type", "location")


def _in_order(events: DataFrame, ts: str, ties: Sequence[str]) -> DataFrame:
    """Events with the number of their partition and their place in it, by player and time."""
    order = [F.col(c).asc_nulls_first() for c in ("player_id", ts, *ties)]
    parts = events.repartitionByRange(*order).sortWithinPartitions(*order)
    # This id counts up from zero in the lower 33 bits, in the order of the rows.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return saved(parts.withColumns({"_part": F.spark_partition_id(), "_place": place}))


def _positions(events: DataFrame, ts: str, ties: Sequence[str]) -> DataFrame:
    """Events with ``_position`` in the whole log, ``event_seq`` in the player's and the player's ``_total``."""
    rows = _in_order(events, ts, ties)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    pieces = rows.groupBy("_part", "player_id").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    player = Window.partitionBy("player_id")
    pieces = pieces.join(offsets, "_part").select(
        F.col("_part").alias("_piece_part"), F.col("player_id").alias("_player"), "_offset",
        F.min(F.col("_offset") + F.col("_first")).over(player).alias("_start"),
        F.sum("_n").over(player).alias("_total"),
    )
    same_piece = (F.col("_part") == F.col("_piece_part")) & F.col("player_id").eqNullSafe(F.col("_player"))
    position = F.col("_offset") + F.col("_place")
    return rows.join(pieces, same_piece).select(
        *events.columns, "_total", position.alias("_position"),
        (position - F.col("_start")).cast("long").alias("event_seq"),
    )


def sequence_player_events(events: DataFrame, ts: str = "event_timestamp",
                           ties: Sequence[str] = SEQUENCE_TIES) -> DataFrame:
    """Add ``event_seq``: each player's rows numbered from 0 in time order.

    Ties in time are broken by ``ties`` ascending, nulls first.
    """
    return _positions(events, ts, ties).select(*events.columns, "event_seq")


def _boundary_label() -> Column:
    return (
        F.when(F.col("event_seq") == 0, F.lit("Login"))
        .when(F.col("event_seq") == F.col("_total") - 1, F.lit("Logout"))
        .otherwise(F.col("event_type"))
    )


def label_player_boundaries(events: DataFrame, ts: str = "event_timestamp",
                            ties: Sequence[str] = SEQUENCE_TIES) -> DataFrame:
    """Number each player's events and relabel the first Login, the last Logout."""
    return _positions(events, ts, ties).withColumn("event_type", _boundary_label()).select(
        *events.columns, "event_seq")


def assign_event_ids(events: DataFrame, prefix: str = "E", ts: str = "event_timestamp",
                     ties: Sequence[str] = SEQUENCE_TIES) -> DataFrame:
    """Gap-free ids ``E0, E1, ...`` over the log ordered by player, then time."""
    return _positions(events, ts, ties).select(
        F.concat(F.lit(prefix), F.col("_position").cast("string")).alias("new_event_id"),
        "player_id", "event_seq", F.col("event_id").alias("source_event_id"),
    )


def relabel_and_renumber_events(events: DataFrame, prefix: str = "E") -> DataFrame:
    """Rewrite cleaned events into the simulator's seven-column layout.

    Boundary labels, new sequential ids and second-resolution time text all
    come from one pass.
    """
    return _positions(events, "event_timestamp", SEQUENCE_TIES).select(
        F.concat(F.lit(prefix), F.col("_position").cast("string")).alias("event_id"),
        "player_id",
        seconds_text(F.col("event_timestamp")).alias("timestamp"),
        _boundary_label().alias("type"),
        F.col("event_details").alias("details"),
        F.col("device_type").alias("device"),
        F.col("location").alias("country"),
    )


def sessions_by_idle_gap(events: DataFrame, gap_minutes: float = 30.0, ts: str = "event_timestamp") -> DataFrame:
    """Split each player's events into sessions at idle gaps over ``gap_minutes``.

    A gap exactly equal to the limit stays in the session; sessions may span
    midnight.  A row's predecessor is the row before it in its partition, or
    the last row of the partition before.  Each partition reduces its rows to
    sessions, and those that go on in the next partition are then merged.
    Sessions of one player lie at least the gap apart, so numbering them puts
    a number of rows together that only the time span bounds.
    """
    rows = _in_order(events.select("player_id", ts, "event_id", "event_type"), ts, ["event_id"])
    this = F.struct(F.col("player_id").alias("player"), F.col(ts).alias("t"))
    edges = rows.groupBy("_part").agg(F.max_by(this, "_place").alias("_last"))
    edges = edges.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_before"))
    within = Window.partitionBy("_part").orderBy("_place")
    linked = rows.join(F.broadcast(edges), "_part").withColumn(
        "_previous", F.coalesce(F.lag(this).over(within), F.col("_before")))
    gap = micros_between(F.col("_previous.t"), F.col(ts))
    goes_on = (F.col("_previous").isNotNull() & F.col("_previous.player").eqNullSafe(F.col("player_id"))
               & (gap <= int(round(gap_minutes * MICROS_PER_MINUTE))))
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    pieces = saved(
        linked.withColumn("_run", F.sum(starts).over(within)).groupBy("_part", "_run", "player_id").agg(
            F.min(ts).alias("first"), F.max(ts).alias("last"), F.count("*").alias("n"),
            F.min(F.struct(F.col(ts).alias("t"), "event_id", "event_type")).alias("opening"))
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.groupBy("_part").agg(F.max("_run").alias("_runs")).select(
        "_part", F.coalesce(F.sum("_runs").over(earlier), F.lit(0)).alias("_offset"))
    sessions = pieces.join(F.broadcast(offsets), "_part").groupBy(
        "player_id", (F.col("_offset") + F.col("_run")).alias("_session")
    ).agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("n").alias("events"), F.min("opening").alias("opening"),
    )
    number = F.row_number().over(Window.partitionBy("player_id").orderBy("_session"))
    return sessions.select(
        "player_id", number.cast("long").alias("session_no"), "session_start", "session_end", "events",
        minutes_between(F.col("session_start"), F.col("session_end")).alias("duration_minutes"),
        F.coalesce(F.col("opening.event_type") == "Login", F.lit(False)).alias("opened_by_login"),
    )
