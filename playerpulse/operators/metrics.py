"""Analytics operators over a stored event table.

The analytics path reads the stored table as it is: it does not dedup, trim
or filter by allow-list.  Dates are always recomputed from the stored event
time text, and rows whose time does not parse keep a null date and count in
no daily series.

Every daily series derives from one aggregate per player and day
(:func:`player_day_summary`): a single shuffle by ``(player_id,
event_date)`` with map-side partial aggregation, then a tiny aggregate by
date.  Hot players therefore never concentrate rows in one task; only
per-task partial sums cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.columns import (
    MICROS_PER_MINUTE,
    event_date,
    event_hour,
    micros_between,
    minutes_between,
    parse_event_time,
    purchase_amount,
    revenue_sums,
    total_revenue,
)
from playerpulse.tables import number_columns

PURCHASE = "InAppPurchase"
SOCIAL = "SocialInteraction"

ANALYTICS_COLUMNS = (
    "event_id", "player_id", "event_timestamp", "event_type", "event_details",
    "device_type", "location", "purchase_amount", "event_date", "event_hour",
)

# Where each analytics column may come from, in order of preference, and the
# default used when a stored table carries none of the names.
_SOURCES = {
    "event_id": (("event_id", "EventID"), None),
    "player_id": (("player_id", "PlayerID"), None),
    "event_timestamp": (("event_timestamp", "EventTimestamp"), None),
    "event_type": (("event_type", "EventType"), None),
    "event_details": (("event_details", "EventDetails"), ""),
    "device_type": (("device_type", "DeviceType"), "Unknown"),
    "location": (("location", "Location"), "Unknown"),
    "purchase_amount": (("purchase_amount",), 0.0),
}

# A session must last at least this long, however close its events are.
MIN_SESSION_MICROS = MICROS_PER_MINUTE


class EventTableError(ValueError):
    """A stored event table lacks a column the analytics need."""


def analytics_view(df: DataFrame) -> DataFrame:
    """Project a stored event table to the ten analytics columns.

    A snake_case column wins over its PascalCase twin.  Absent optional
    columns take defaults (details ``''``, device and location
    ``'Unknown'``, amount ``0.0``).  ``event_timestamp`` stays the stored
    text; ``event_date`` and ``event_hour`` are recomputed from it and are
    null when it does not parse.  Stored date and hour are ignored, so a
    date filter meant for partition pruning belongs before this step.
    """
    numbered = number_columns(df)
    place = {name: number for name, number in zip(reversed(df.columns), reversed(numbered.columns))}
    cols: list[Column] = []
    for name, (options, default) in _SOURCES.items():
        found = next((c for c in options if c in place), None)
        if found is not None:
            expr = F.col(place[found])
        elif default is None:
            raise EventTableError(f"event table lacks required column: {name}")
        else:
            expr = F.lit(default)
        kind = "double" if name == "purchase_amount" else "string"
        cols.append(expr.cast(kind).alias(name))
    view = numbered.select(*cols)
    parsed = parse_event_time(F.col("event_timestamp"))
    return view.withColumns({"event_date": event_date(parsed), "event_hour": event_hour(parsed)})


def timestamped_events(df: DataFrame) -> DataFrame:
    """Analytics rows with a stored time, parsed; unparseable times stay as null."""
    view = analytics_view(df)
    return view.where(F.col("event_timestamp").isNotNull()).withColumn(
        "event_timestamp", parse_event_time(F.col("event_timestamp"))
    ).select(*ANALYTICS_COLUMNS)


def events_of_type(events: DataFrame, event_type: str) -> DataFrame:
    """Rows whose event_type is exactly ``event_type``."""
    return events.where(F.col("event_type") == F.lit(event_type))


def purchase_events(events: DataFrame) -> DataFrame:
    """In-app purchases with the amount read from the payload."""
    return events_of_type(events, PURCHASE).withColumn(
        "purchase_amount", purchase_amount(F.col("event_details"))
    )


def social_events(events: DataFrame) -> DataFrame:
    """Social interaction rows, players with no session included."""
    return events_of_type(events, SOCIAL)


def player_day_parts(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Bounds and sums of ``events`` per player, non-null date and extra ``keys``.

    Parts of several sets of events can be stored, and :func:`merge_player_days`
    adds them up without their events.
    """
    is_purchase = F.col("event_type") == F.lit(PURCHASE)
    is_social = F.col("event_type") == F.lit(SOCIAL)
    return (
        events.where(F.col("event_date").isNotNull())
        .groupBy(*keys, "player_id", "event_date")
        .agg(
            F.min("event_timestamp").alias("first_ts"),
            F.max("event_timestamp").alias("last_ts"),
            F.count("event_timestamp").alias("events"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(is_purchase, 1)).alias("purchases"),
            *revenue_sums(F.col("event_details"), is_purchase),
            F.count(F.when(is_social, 1)).alias("social"),
        )
    )


def _with_sessions(days: DataFrame) -> DataFrame:
    span = micros_between(F.col("first_ts"), F.col("last_ts"))
    is_session = F.col("player_id").isNotNull() & (F.col("events") > 1)
    return days.withColumns({
        "span_micros": span,
        "session_micros": F.when(is_session, F.greatest(span, F.lit(MIN_SESSION_MICROS))),
    })


def merge_player_days(parts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The :func:`player_day_summary` of all events whose parts are given."""
    sums = [F.sum(name).alias(name) for name in ("events", "rows", "purchases", "revenue", "long_revenue", "social")]
    return _with_sessions(
        parts.groupBy(*keys, "player_id", "event_date")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), *sums)
    )


def player_day_summary(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per player (null included), non-null date and extra ``keys``.

    Columns: ``first_ts``, ``last_ts``, ``events`` (rows with a timestamp),
    ``rows``, ``purchases``, ``revenue`` and ``long_revenue`` (the two parts
    of the payload amounts' sum), ``social``, ``span_micros`` and ``session_micros`` (span raised
    to the one-minute floor when the day is a session, else null).
    """
    return _with_sessions(player_day_parts(events, keys))


def player_day_spans(events: DataFrame) -> DataFrame:
    """First and last event time and event count per non-null player and day."""
    return (
        events.where(F.col("event_date").isNotNull() & F.col("player_id").isNotNull())
        .groupBy("player_id", F.col("event_date").alias("date_only"))
        .agg(
            F.min("event_timestamp").alias("first_ts"),
            F.max("event_timestamp").alias("last_ts"),
            F.count("event_timestamp").alias("events"),
        )
    )


def minutes_per_player_day(spans: DataFrame) -> DataFrame:
    """Fractional minutes between first and last event, no lower bound."""
    return spans.select(
        "player_id", "date_only",
        minutes_between(F.col("first_ts"), F.col("last_ts")).alias("minutes"),
    )


def session_durations(spans: DataFrame) -> DataFrame:
    """Session length per player and day; a session needs two events.

    Length is the span in minutes raised to at least one minute.
    """
    micros = F.greatest(micros_between(F.col("first_ts"), F.col("last_ts")), F.lit(MIN_SESSION_MICROS))
    return spans.where(F.col("events") > 1).select(
        "player_id", "date_only",
        (micros.cast("double") / F.lit(float(MICROS_PER_MINUTE))).alias("duration_minutes"),
    )


def daily_series(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate a player-day summary to one row per date and extra ``keys``.

    Columns: ``date``, ``dau``, ``sessions``, ``avg_duration`` (null without
    sessions), ``purchases``, ``revenue``, ``social``.  The mean duration is
    an exact integer sum of microseconds divided once, so it does not depend
    on partitioning or row order.
    """
    return summary.groupBy(*keys, F.col("event_date").alias("date")).agg(
        F.count("player_id").alias("dau"),
        F.count("session_micros").alias("sessions"),
        (F.try_divide(F.sum("session_micros").cast("double"), F.count("session_micros"))
         / F.lit(float(MICROS_PER_MINUTE))).alias("avg_duration"),
        F.sum("purchases").alias("purchases"),
        total_revenue(F.sum("revenue"), F.sum("long_revenue")).alias("revenue"),
        F.sum("social").alias("social"),
    )


def daily_monetization(summary: DataFrame) -> DataFrame:
    """Paying players and revenue per active player, one row per date.

    Columns: ``date``, ``dau``, ``paying_users`` (identified players with at
    least one purchase that day, whether or not its amount reads),
    ``purchases``, ``revenue`` (0 on a day without purchases), ``arpdau``
    (revenue per active player), ``arppu`` (revenue per paying player,
    null without payers) and ``conversion`` (paying share of active
    players).  Revenue counts every purchase of the day, anonymous ones
    included, as the revenue series does; only identified players are
    counted as users.  Built on the player-day summary, so it costs one
    partially aggregated shuffle and a tiny aggregate by date.
    """
    identified = F.col("player_id").isNotNull()
    daily = summary.groupBy(F.col("event_date").alias("date")).agg(
        F.count("player_id").alias("dau"),
        F.count(F.when(identified & (F.col("purchases") > 0), 1)).alias("paying_users"),
        F.sum("purchases").alias("purchases"),
        total_revenue(F.sum("revenue"), F.sum("long_revenue")).alias("revenue"),
    )
    return daily.withColumns({
        "arpdau": F.try_divide(F.col("revenue"), F.col("dau")),
        "arppu": F.try_divide(F.col("revenue"), F.col("paying_users")),
        "conversion": F.try_divide(F.col("paying_users").cast("double"), F.col("dau")),
    })


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct non-null players per non-null date, exact."""
    return (
        events.where(F.col("event_date").isNotNull())
        .groupBy(F.col("event_date").alias("date"))
        .agg(F.count_distinct("player_id").alias("dau"))
    )


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct players per date by HyperLogLog++ with relative error ``rsd``.

    The sketch merges per task, so memory per date stays fixed however many
    events a date holds.
    """
    return (
        events.where(F.col("event_date").isNotNull())
        .groupBy(F.col("event_date").alias("date"))
        .agg(F.approx_count_distinct("player_id", rsd).cast("long").alias("dau_estimate"))
    )


def avg_session_duration(durations: DataFrame) -> DataFrame:
    """Unweighted mean session length per date with sessions."""
    micros = F.round(F.col("duration_minutes") * F.lit(float(MICROS_PER_MINUTE))).cast("long")
    return durations.groupBy(F.col("date_only").alias("date")).agg(
        (F.sum(micros).cast("double") / F.count(F.lit(1)) / F.lit(float(MICROS_PER_MINUTE)))
        .alias("avg_duration")
    )


def daily_session_count(durations: DataFrame) -> DataFrame:
    """Sessions per date."""
    return durations.groupBy(F.col("date_only").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions")
    )


def daily_revenue(events: DataFrame) -> DataFrame:
    """Exact sum of payload amounts of purchases per non-null date."""
    return (
        events_of_type(events, PURCHASE)
        .where(F.col("event_date").isNotNull())
        .groupBy(F.col("event_date").alias("date"))
        .agg(*revenue_sums(F.col("event_details"), F.lit(True)))
        .select("date", total_revenue(F.col("revenue"), F.col("long_revenue")).alias("revenue"))
    )


def daily_social_count(events: DataFrame) -> DataFrame:
    """Social interaction rows per non-null date, any player."""
    return (
        social_events(events)
        .where(F.col("event_date").isNotNull())
        .groupBy(F.col("event_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("social_count"))
    )


def social_per_session(social: DataFrame, sessions: DataFrame) -> DataFrame:
    """Social events per session on dates present in both inputs.

    Both sides hold one row per date, so the join is tiny; adaptive
    execution turns it into a broadcast join at run time.
    """
    return social.join(sessions, "date", "inner").select(
        "date", (F.col("social_count") / F.col("sessions")).alias("social_per_session")
    )


def approx_session_quantiles(durations: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Session count and approximate median and 90th percentile per date.

    ``percentile_approx`` keeps a fixed-size mergeable sketch per date, so a
    date with billions of sessions costs the same memory as a small one.
    Its rank error is at most ``1 / accuracy`` of the date's sessions.
    """
    q = F.percentile_approx("duration_minutes", [0.5, 0.9], accuracy)
    return (
        durations.groupBy(F.col("date_only").alias("date"))
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
        .select("date", "sessions", F.col("_q")[0].alias("p50_minutes"),
                F.col("_q")[1].alias("p90_minutes"))
    )
