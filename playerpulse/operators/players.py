"""Player and activity reports over cleaned events.

All of these are grouped aggregates with map-side partial aggregation, so a
hot account (a load-test player with a large share of all rows) adds work
to every map task evenly instead of piling onto one reducer.  Distinct
counts are computed by first reducing to distinct keys, which Spark also
aggregates partially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playerpulse.functions.columns import integer_after, revenue_sums, strip_whitespace, total_revenue
from playerpulse.operators.metrics import PURCHASE

LEVEL_COMPLETE = "LevelComplete"


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Events and distinct players per date, hour and event type."""
    return events.groupBy("event_date", "event_hour", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("player_id").alias("players"),
    )


def daily_active_users_by_device(events: DataFrame) -> DataFrame:
    """Distinct players per date and device; a player counts under each device used."""
    return events.groupBy("event_date", "device_type").agg(
        F.count_distinct("player_id").alias("dau")
    )


def daily_revenue_by_location(events: DataFrame) -> DataFrame:
    """Exact payload revenue and purchase count per date and location text."""
    return (
        events.where(F.col("event_type") == PURCHASE)
        .groupBy("event_date", "location")
        .agg(*revenue_sums(F.col("event_details"), F.lit(True)), F.count(F.lit(1)).alias("purchases"))
        .select("event_date", "location",
                total_revenue(F.col("revenue"), F.col("long_revenue")).alias("revenue"), "purchases")
    )


def top_players_by_events(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` players with the most events, ties by player id.

    Per-player totals come from a partial aggregate; the top-k itself is a
    bounded ``TakeOrderedAndProject`` that keeps ``k`` rows per task.
    """
    per_day = events.groupBy("player_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
    per_player = per_day.groupBy("player_id").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("active_days")
    )
    # The grand total is a one-row aggregate, joined to the k top rows.
    total = per_player.agg(F.sum("events").alias("_total")).withColumn("_one", F.lit(1))
    top = per_player.orderBy(F.col("events").desc(), F.col("player_id").asc()).limit(k)
    order = Window.orderBy(F.col("events").desc(), F.col("player_id").asc())
    ranked = top.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "player_id", "events", "active_days",
        (F.col("events") / F.col("_total")).alias("share"),
    )


def player_lifetime_summary(events: DataFrame) -> DataFrame:
    """One row per player over all events.

    First reduces to one row per player and day, with the few device types used
    that day, then to one row per player, so no step holds a player's raw rows.
    """
    is_purchase = F.col("event_type") == PURCHASE
    days = events.groupBy("player_id", "event_date").agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(is_purchase, 1)).alias("purchases"),
        *revenue_sums(F.col("event_details"), is_purchase),
        F.collect_set("device_type").alias("devices"),
    )
    return days.groupBy("player_id").agg(
        F.min("first_ts").alias("first_seen"),
        F.max("last_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("n").alias("events"),
        F.count(F.when(F.col("n") > 1, 1)).alias("sessions"),
        F.sum("purchases").alias("purchases"),
        total_revenue(F.sum("revenue"), F.sum("long_revenue")).alias("revenue"),
        F.size(F.array_distinct(F.flatten(F.collect_set("devices")))).cast("long").alias("devices"),
    )


def retention_by_first_day(events: DataFrame) -> DataFrame:
    """Per first-seen date: cohort size and returns one and seven days later.

    Works on distinct player-days: each player's first date is joined back
    to their active dates, and the cohort counts are conditional counts.
    """
    active = events.select("player_id", "event_date").distinct()
    first = active.groupBy("player_id").agg(F.min("event_date").alias("first_date"))
    offset = F.date_diff(F.col("event_date"), F.col("first_date"))
    return (
        active.join(first, "player_id")
        .where(offset.isin(0, 1, 7))
        .groupBy("first_date")
        .agg(
            F.count(F.when(offset == 0, 1)).alias("players"),
            F.count(F.when(offset == 1, 1)).alias("day1"),
            F.count(F.when(offset == 7, 1)).alias("day7"),
        )
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Distinct players per active date, over 7 and over 30 days up to it, and the daily share of the latter.

    A player's active day counts in a span until the player's next active day
    takes over or the span has passed.  So each player-day adds one at its date
    and takes one away where it stops counting; running sums over the calendar
    give the distinct players without repeating a player-day for every span.
    """
    days = events.select("player_id", "event_date").distinct()
    following = F.lead("event_date").over(Window.partitionBy("player_id").orderBy("event_date"))

    def change(date: Column, dau: int, wau: int, mau: int) -> Column:
        return F.struct(date.alias("date"), F.lit(dau).alias("dau"), F.lit(wau).alias("wau"), F.lit(mau).alias("mau"))

    day = F.col("event_date")
    changes = days.withColumn("following", following).select(F.inline(F.array(
        change(day, 1, 1, 1),
        change(F.least("following", F.date_add(day, 7)), 0, -1, 0),
        change(F.least("following", F.date_add(day, 30)), 0, 0, -1),
    )))
    daily = changes.groupBy("date").agg(*[F.sum(c).alias(c) for c in ("dau", "wau", "mau")])
    so_far = Window.orderBy("date")
    return (
        daily.select("date", "dau", F.sum("wau").over(so_far).alias("wau"), F.sum("mau").over(so_far).alias("mau"))
        .where(F.col("dau") > 0).withColumn("stickiness", F.col("dau") / F.col("mau"))
    )


def cohort_revenue(events: DataFrame) -> DataFrame:
    """Revenue of each first-seen cohort by days since, and how it adds up per player.

    Days on which a cohort buys nothing have no row.  Events reduce to one row
    per player and day first; all windows run over calendar-bounded groups.
    """
    is_purchase = F.col("event_type") == PURCHASE
    days = events.groupBy("player_id", "event_date").agg(
        *revenue_sums(F.col("event_details"), is_purchase), F.count(F.when(is_purchase, 1)).alias("purchases"))
    first = F.min("event_date").over(Window.partitionBy("player_id"))
    by_day = (
        days.withColumn("first_date", first)
        .groupBy("first_date", F.date_diff("event_date", "first_date").alias("day_no"))
        .agg(F.count("*").alias("active"), F.sum("purchases").alias("purchases"),
             F.sum("revenue").alias("exact"), F.sum("long_revenue").alias("long"))
    )
    cohort = Window.partitionBy("first_date")
    so_far = cohort.orderBy("day_no")
    return (
        by_day.select(
            "first_date", "day_no", "purchases",
            F.sum(F.when(F.col("day_no") == 0, F.col("active"))).over(cohort).alias("players"),
            total_revenue(F.col("exact"), F.col("long")).alias("revenue"),
            total_revenue(F.sum("exact").over(so_far), F.sum("long").over(so_far)).alias("cumulative_revenue"),
        )
        .where(F.col("purchases") > 0)
        .select("first_date", "day_no", "players", "revenue", "cumulative_revenue",
                (F.col("cumulative_revenue") / F.col("players")).alias("revenue_per_player"))
    )


def level_progression(events: DataFrame) -> DataFrame:
    """Per game level: players, completions, players who got no further, best and mean score."""
    levels = (
        events.where(F.col("event_type") == LEVEL_COMPLETE)
        .select("player_id", integer_after(F.col("event_details"), "Level:").alias("level"),
                integer_after(F.col("event_details"), "Score:").alias("score"))
        .where(F.col("level").isNotNull())
        .groupBy("player_id", "level")
        .agg(F.count("*").alias("completions"), F.max("score").alias("best"), F.count("score").alias("scored"),
             F.sum(F.col("score").cast("decimal(18,0)")).alias("total"))
    )
    highest = F.max("level").over(Window.partitionBy("player_id"))
    return levels.withColumn("highest", highest).groupBy("level").agg(
        F.count("*").alias("players"), F.sum("completions").alias("completions"),
        F.count(F.when(F.col("level") == F.col("highest"), 1)).alias("stopped"), F.max("best").alias("best_score"),
        F.try_divide(F.sum("total").cast("double"), F.sum("scored")).alias("mean_score"),
    )


def weekly_player_flow(events: DataFrame) -> DataFrame:
    """Per calendar week from Monday: active players, split by their past, and those lost since the week before.

    A player's weeks are distinct first, so a busy account is one row a week.
    Weeks without events between the first and the last are included.
    """
    week = F.trunc("event_date", "week").alias("week_start")
    weeks = events.select("player_id", week).distinct()
    before = F.lag("week_start").over(Window.partitionBy("player_id").orderBy("week_start"))
    stayed = F.col("before") == F.date_sub("week_start", 7)
    counts = weeks.withColumn("before", before).groupBy("week_start").agg(
        F.count("*").alias("active"), F.count_if(F.col("before").isNull()).alias("new_players"),
        F.count_if(stayed).alias("retained"), F.count_if(~stayed).alias("returned"),
    )
    span = counts.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("interval 7 days"))).alias("week_start"))
    active_before = F.lag("active", 1, 0).over(Window.orderBy("week_start"))
    return calendar.join(counts, "week_start", "left").na.fill(0).withColumn("lost", active_before - F.col("retained"))


def revenue_by_level_reached(events: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue by the highest level a player had completed when buying; null before any.

    Each player's level events shrink to the moments at which a higher level
    was reached.  These few travel with the player's purchases.
    """
    player_time = Window.partitionBy("player_id").orderBy("at", F.desc("level"))
    reached = (
        events.where(F.col("event_type") == LEVEL_COMPLETE)
        .select("player_id", "event_timestamp", integer_after(F.col("event_details"), "Level:").alias("level"))
        .where("level is not null").groupBy("player_id", "level").agg(F.min("event_timestamp").alias("at"))
        .withColumn("highest", F.max("level").over(player_time.rowsBetween(Window.unboundedPreceding, -1)))
        .where("highest is null or level > highest")
        .groupBy("player_id").agg(F.collect_list(F.struct("at", "level")).alias("steps"))
    )
    purchases = events.where(F.col("event_type") == PURCHASE).select("player_id", "event_timestamp", "event_details")
    steps_before = F.filter("steps", lambda step: step["at"] <= F.col("event_timestamp"))
    by_player = purchases.join(reached, "player_id", "left").withColumn(
        "level", F.array_max(F.transform(steps_before, lambda step: step["level"]))
    ).groupBy("player_id", "level").agg(
        F.count("*").alias("purchases"), F.min("event_timestamp").alias("first"),
        *revenue_sums(F.col("event_details"), F.lit(True)),
    )
    earliest = F.min("first").over(Window.partitionBy("player_id"))
    return by_player.withColumn("earliest", earliest).groupBy("level").agg(
        F.sum("purchases").alias("purchases"), F.count("*").alias("buyers"), F.count_if(F.col("first") == F.col("earliest")).alias("first_buyers"),
        total_revenue(F.sum("revenue"), F.sum("long_revenue")).alias("revenue"),
    )


def items_bought_together(events: DataFrame) -> DataFrame:
    """Pairs of shop items that the same players bought, and how much more often than by chance (``lift``).

    A player's items are distinct first, so what meets per player is bounded by
    the number of items in the shop.
    """
    details, marker = F.col("event_details"), "Item:"
    text = F.substr(details, F.instr(details, marker) + F.lit(len(marker)))
    item = F.when(F.instr(details, marker) > 0, strip_whitespace(F.substring_index(text, ",", 1)))
    bought = events.where(F.col("event_type") == PURCHASE).select("player_id", item.alias("item")).where("item <> ''").distinct()
    buyers = bought.groupBy("item").agg(F.count("*").alias("buyers"))
    both = (
        bought.withColumnRenamed("item", "item_a").join(bought.withColumnRenamed("item", "item_b"), "player_id").where("item_a < item_b")
        .groupBy("item_a", "item_b").agg(F.count("*").alias("buyers_both"))
    )
    everyone = bought.agg(F.count_distinct("player_id").alias("everyone"))
    lift = F.col("buyers_both") * F.col("everyone").cast("double") / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return (
        both.join(buyers.toDF("item_a", "buyers_a"), "item_a").join(buyers.toDF("item_b", "buyers_b"), "item_b")
        .join(F.broadcast(everyone)).select("item_a", "item_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift"))
    )
