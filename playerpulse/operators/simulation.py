"""A made-up event log for a real player population, for load tests.

Every draw is a hash of the seed, the player and what is drawn.  So a player's
events don't depend on partitions or on other players, a lost task computes the
same rows again, and equal seeds give equal logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.columns import format_event_details, timestamp_from_offset
from playerpulse.tables import saved

START = "2023-01-01 00:00:00"
SECONDS = 180 * 24 * 60 * 60
EVENTS_PER_PLAYER = (50, 200)
LEVELS = (1, 100)
SCORES = (1000, 50000)
DEVICES = ("Android", "iOS", "PC")
COUNTRIES = ("USA", "China", "Singapore", "Brazil", "Japan", "Germany", "India", "UK", "France", "Canada")
TYPES = ("LevelComplete", "InAppPurchase", "SocialInteraction")
AMOUNTS = ("0.99", "2.99", "4.99", "9.99", "19.99", "49.99", "99.99")
ACTIONS = ("JoinGuild", "SendMessage", "AddFriend", "ShareScore")


def _first_ids(players: DataFrame) -> DataFrame:
    """``players(player_id, n)`` with ``first``: the sum of ``n`` over all players before, in binary order of their ids."""
    rows = saved(players.repartitionByRange("player_id").sortWithinPartitions("player_id").withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    before = F.sum("n").over(Window.partitionBy("part").orderBy("player_id").rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("before", F.coalesce(before, F.lit(0))).join(offsets, "part").select(
        "player_id", "n", (F.col("offset") + F.col("before")).alias("first"))


def simulate_event_log(players: DataFrame, seed: int = 42) -> DataFrame:
    """A log of 50 to 200 events for each distinct ``player_id``, in the simulator's seven columns.

    A player has one device and one country.  The first event is a Login and
    the last a Logout; all else is drawn independently and uniformly.  Ids
    count up without gaps by player and time.  A null id is no player.
    """
    def draw(what: str, bounds: tuple[int, int], *parts: Column) -> Column:
        low, high = bounds
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(what), "player_id", *parts), F.lit(high - low + 1)) + F.lit(low)

    def choose(what: str, options: tuple[str, ...], *parts: Column) -> Column:
        return F.element_at(F.lit(list(options)), draw(what, (1, len(options)), *parts).cast("int"))

    known = players.select("player_id").where("player_id is not null").distinct()
    numbered = _first_ids(known.withColumn("n", draw("events", EVENTS_PER_PLAYER)))
    # Players are few bytes each, so Spark would leave them, and all their events, to a single task.
    tasks = players.sparkSession.sparkContext.defaultParallelism * 4
    numbered = numbered.repartitionByRange(tasks, "first").sortWithinPartitions("first")
    times = F.transform(F.sequence(F.lit(1), F.col("n")), lambda event: draw("time", (0, SECONDS), event))
    place = F.col("place")
    events = numbered.select("*", F.posexplode(F.array_sort(times)).alias("place", "seconds")).withColumn(
        "type", F.when(place == 0, "Login").when(place == F.col("n") - 1, "Logout").otherwise(choose("type", TYPES, place)))
    details = format_event_details(
        F.col("type"), draw("level", LEVELS, place), draw("score", SCORES, place),
        choose("amount", AMOUNTS, place), choose("action", ACTIONS, place))
    return events.select(
        F.concat(F.lit("E"), (F.col("first") + place).cast("string")).alias("event_id"), "player_id",
        timestamp_from_offset(F.lit(START).cast("timestamp_ntz"), F.col("seconds")).alias("timestamp"), "type", details.alias("details"),
        choose("device", DEVICES).alias("device"), choose("country", COUNTRIES).alias("country"),
    )
