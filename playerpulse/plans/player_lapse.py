"""How likely each player is to stop playing, learned from earlier dates.

The model looks back from several dates whose outcomes are known and learns
which histories were followed by silence.  It is stored, so that later runs can
score players without learning anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.tables import saved

FEATURES = ("active_days", "events", "since_first", "since_last", "recent_days")
RECENT_DAYS = 30
#: Dates to look back from, each one span of outcomes before the next.
LESSONS = 4


class NoLessonError(ValueError):
    """No earlier date has both players who lapsed and players who went on."""


def player_days(events: DataFrame) -> DataFrame:
    """Events per player and date: all that scores are made from."""
    return events.groupBy("player_id", "event_date").agg(F.count("*").alias("events"))


def histories(days: DataFrame, cut_dates: list[dt.date], span: int) -> DataFrame:
    """Each player's history before each cut date, and whether no event followed within ``span`` days."""
    cuts = F.explode(F.array(*[F.lit(date) for date in cut_dates])).alias("cut_date")
    date, cut = F.col("event_date"), F.col("cut_date")
    before = date < cut
    sums = days.select("*", cuts).groupBy("player_id", "cut_date").agg(
        F.count_if(before).alias("active_days"),
        F.sum(F.when(before, F.col("events"))).alias("events"),
        F.max(F.when(before, F.datediff(cut, date))).alias("since_first"),
        F.min(F.when(before, F.datediff(cut, date))).alias("since_last"),
        F.count_if(before & (date >= F.date_sub(cut, RECENT_DAYS))).alias("recent_days"),
        (F.count_if(~before & (date < F.date_add(cut, span))) == 0).alias("lapsed"),
    ).where("active_days > 0")
    return sums.select("player_id", "cut_date", *[F.log1p(name).alias(name) for name in FEATURES], "lapsed")


def learn_lapses(days: DataFrame, cut_date: dt.date, span: int = 14) -> PipelineModel:
    """A model of lapses, from outcomes known before ``cut_date`` only."""
    cuts = [cut_date - dt.timedelta(days=span * n) for n in range(1, LESSONS + 1)]
    lessons = saved(histories(days.where(F.col("event_date") < F.lit(cut_date)), cuts, span).withColumn("label", F.col("lapsed").cast("double")))
    if lessons.select("label").distinct().count() < 2:
        raise NoLessonError(f"all players went on or all lapsed in the {span * LESSONS} days before {cut_date}")
    regression = LogisticRegression(regParam=0.01, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), regression]).fit(lessons)


def score_lapses(days: DataFrame, model: PipelineModel, cut_date: dt.date, span: int = 14) -> DataFrame:
    """``player_id, score, lapsed`` for each player with an event before ``cut_date``.

    ``score`` is the estimated probability of no event on ``cut_date`` or the
    ``span - 1`` dates after it; ``lapsed`` tells what happened.
    """
    scored = model.transform(histories(days, [cut_date], span))
    # Sums of doubles differ in their last digits with the order of rows.
    return scored.select("player_id", F.round(vector_to_array("probability")[1], 9).alias("score"), "lapsed")


def player_lapse_scores(events: DataFrame, model_folder: str, cut_date: dt.date = dt.date(2023, 6, 1), span: int = 14) -> DataFrame:
    """Learn from cleaned ``events``, store the model in the new folder ``model_folder`` and score with the stored one.

    Without a lesson in the earlier dates nothing is stored, and the score only
    rises with the days since a player's last event.
    """
    days = saved(player_days(events))
    try:
        learn_lapses(days, cut_date, span).save(model_folder)
    except NoLessonError:
        silence = F.expm1("since_last")
        return histories(days, [cut_date], span).select("player_id", (silence / (silence + span)).alias("score"), "lapsed")
    return score_lapses(days, PipelineModel.load(model_folder), cut_date, span)
