"""What each disabled cleaning rule would change if it were enabled.

One pass over the raw rows finds for every row which disabled rules would let
it through on their own, so the number of rules adds no scan.  Only rules that
keep one row per id need the surviving rows again, which are stored for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from playerpulse.functions.columns import parse_event_time, strip_whitespace
from playerpulse.operators.cleaning import clean_conformed, clean_events, conform_events
from playerpulse.rules import EVENT_COLUMNS, REQUIRED_COLUMNS, rules_from_rows
from playerpulse.tables import saved


def _rules_needed(value: Column, allowed: Sequence[str], disabled: Sequence[Row]) -> Column:
    """The disabled rules that each admit ``value``; empty if it is allowed as it is, null if nothing admits it."""
    needed = F.when(value.isin(list(allowed)), F.array().cast("array<long>"))
    for name in sorted({rule["rule_value"] for rule in disabled} - set(allowed)):
        needed = needed.when(value == name, _numbers(rule for rule in disabled if rule["rule_value"] == name))
    return needed


def _numbers(rules) -> Column:
    return F.array(*[F.lit(rule["rule_id"]).cast("long") for rule in rules]).cast("array<long>")


def cleaning_rule_impact(raw: DataFrame, rule_table: DataFrame) -> DataFrame:
    """One row per disabled rule: ``rule_id, rule_kind, rule_value, rows_kept, rows_gained``.

    ``rows_kept`` is how many rows cleaning would keep with this rule enabled
    beside those that are, and ``rows_gained`` how many more than now (fewer, if
    negative).  Every rule is judged alone.  The rule table is small and read to
    the driver once.
    """
    table = rule_table.where("enabled is not null").collect()
    enabled, disabled = [r for r in table if r["enabled"]], [r for r in table if not r["enabled"]]
    rules = rules_from_rows(enabled)

    def of(kind: str) -> list[Row]:
        return [r for r in disabled if r["rule_kind"] == kind and r["rule_value"] is not None]

    rows = conform_events(raw, rules).select(*[F.col(c).cast("string").alias(c) for c in EVENT_COLUMNS])
    tokens = of("null_token")
    rows = rows.withColumn("_token", F.lit(None).cast("long"))
    if tokens:
        forms = [F.struct(*EVENT_COLUMNS, "_token")] + [
            F.when(_holds(r["rule_value"]), F.struct(
                *[F.when(F.col(c) != r["rule_value"], F.col(c)).alias(c) for c in EVENT_COLUMNS], F.lit(r["rule_id"]).cast("long").alias("_token")))
            for r in tokens
        ]
        rows = rows.select(F.explode(F.array_compact(F.array(*forms))).alias("row")).select("row.*")

    time = F.col("event_timestamp")
    layouts = F.array_compact(F.array(*[
        F.when(parse_event_time(time, [r["rule_value"]]).isNotNull(), F.lit(r["rule_id"]).cast("long")) for r in of("timestamp_format")
    ]).cast("array<long>"))
    rows = rows.where(reduce(Column.__and__, [F.col(c).isNotNull() for c in REQUIRED_COLUMNS])).withColumns({
        "_type": _rules_needed(strip_whitespace(F.col("event_type")), rules.event_types, of("event_type")),
        "_device": _rules_needed(strip_whitespace(F.col("device_type")), rules.devices, of("device_type")),
        "_time": F.when(parse_event_time(time, rules.timestamp_formats).isNotNull(), F.array().cast("array<long>"))
        .otherwise(F.when(F.size(layouts) > 0, layouts)),
    }).dropna(subset=["_type", "_device", "_time"])
    needs = [F.col(c) for c in ("_type", "_device", "_time")]
    kinds = sum((F.when(F.size(c) > 0, 1).otherwise(0) for c in needs), F.lit(0))
    # A row in a form that a token gives it exists under that token's rule only.
    rows = rows.where((kinds == 0) | ((kinds == 1) & F.col("_token").isNull())).select(
        *EVENT_COLUMNS, ((kinds == 0) & F.col("_token").isNull()).alias("_now"),
        F.when(F.col("_token").isNotNull(), F.array("_token")).otherwise(F.concat(*needs)).alias("_rules"),
    )
    # Equal rows meet first: grouping before the shuffle as well would keep a whole scan split in memory.
    rows = rows.repartition(*EVENT_COLUMNS)
    if tokens:
        distinct = rows.groupBy(*EVENT_COLUMNS).agg(F.bool_or("_now").alias("_now"), F.flatten(F.collect_set("_rules")).alias("_rules"))
    else:
        distinct = rows.dropDuplicates(list(EVENT_COLUMNS))

    def kept_under(rule: Row | None) -> Column:
        if rule is None:
            return F.col("_now")
        stays = F.col("_now") & ~_holds(rule["rule_value"]) if rule in tokens else F.col("_now")
        return stays | F.array_contains("_rules", F.lit(rule["rule_id"]).cast("long"))

    cases = {None if rule is None else rule["rule_id"]: (rule, rules_from_rows([*enabled, *([rule] if rule else [])])) for rule in (None, *disabled)}
    renamed = {r["rule_id"] for r in of("column_alias") if r["rule_value"] in raw.columns}
    one_per_id = {n for n, (_, case) in cases.items() if case.dedup_by} - renamed
    if one_per_id:
        distinct = saved(distinct)
    counted = [n for n in cases if n not in one_per_id | renamed]
    parts = []
    if counted:
        counts = distinct.agg(*[F.count_if(kept_under(cases[n][0])).alias(f"n{i}") for i, n in enumerate(counted)])
        pairs = [F.struct(F.lit(n).cast("long").alias("rule_id"), F.col(f"n{i}").alias("rows_kept")) for i, n in enumerate(counted)]
        parts.append(counts.select(F.explode(F.array(*pairs)).alias("case")).select("case.*"))
    for n in [*one_per_id, *renamed]:
        rule, case = cases[n]
        cleaned = clean_events(raw, case) if n in renamed else clean_conformed(distinct.where(kept_under(rule)), case, drop_repeats=False)
        parts.append(cleaned.agg(F.count("*").alias("rows_kept")).select(F.lit(n).cast("long").alias("rule_id"), "rows_kept"))
    found = reduce(DataFrame.unionByName, parts)
    now = F.max(F.when(F.col("rule_id").isNull(), F.col("rows_kept"))).over(Window.partitionBy(F.lit(0)))
    gained = found.select("rule_id", "rows_kept", (F.col("rows_kept") - now).alias("rows_gained"))
    return rule_table.where("not enabled").select(F.col("rule_id").cast("long").alias("rule_id"), "rule_kind", "rule_value").join(gained, "rule_id")


def _holds(token: str) -> Column:
    """Whether any field of a row is ``token``."""
    return reduce(Column.__or__, [F.col(c).eqNullSafe(F.lit(token)) for c in EVENT_COLUMNS])
