"""Cleaning operators for raw game event rows.

Each operator is a plain ``DataFrame -> DataFrame`` step so that jobs chain
them with ``DataFrame.transform``.  Only :func:`dedup_rows` and
:func:`dedup_event_ids` shuffle; everything else is a narrow projection or
filter that Catalyst fuses into one code-generated stage and pushes towards
the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.columns import (
    DEFAULT_NULL_TOKENS,
    event_date,
    event_hour,
    normalize_id,
    null_if_token,
    parse_event_time,
    row_digest,
    strip_whitespace,
)
from playerpulse.rules import (
    CLEANED_COLUMNS,
    DEFAULT_ALIASES,
    DEFAULT_DEVICES,
    DEFAULT_EVENT_TYPES,
    DEFAULT_FILLS,
    EVENT_COLUMNS,
    REQUIRED_COLUMNS,
    CleaningRules,
)
from playerpulse.tables import number_columns


class MissingColumnError(KeyError):
    """A required event column is absent from the input."""


def null_tokens(df: DataFrame, tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
                columns: Iterable[str] | None = None) -> DataFrame:
    """Turn whole-field missing-value markers into nulls in string columns."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
    }
    numbered = number_columns(df)
    return numbered.select(*[
        (null_if_token(F.col(number), tokens) if name in targets else F.col(number)).alias(name)
        for name, number in zip(df.columns, numbered.columns)
    ])


def standardize_columns(df: DataFrame, aliases: Mapping[str, str] = DEFAULT_ALIASES) -> DataFrame:
    """Rename known header aliases to canonical snake_case names.

    When the canonical column already exists its values win and the alias
    column is dropped.  Columns with other names pass through.  Header
    names compare exactly.  Canonical event columns come first, in their
    usual order, then the other columns as read.
    """
    numbered = number_columns(df)
    present = set(df.columns)
    chosen: dict[str, Column] = {}
    others: list[Column] = []
    for name, number in zip(df.columns, numbered.columns):
        target = aliases.get(name, name)
        if target != name and target in present:
            continue
        column = F.col(number).alias(target)
        if target in EVENT_COLUMNS:
            chosen.setdefault(target, column)
        else:
            others.append(column)
    return numbered.select(*[chosen[c] for c in EVENT_COLUMNS if c in chosen], *others)


def require_columns(df: DataFrame, names: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail, naming the first absent column, unless all ``names`` exist."""
    for name in names:
        if name not in df.columns:
            raise MissingColumnError(f"missing required column: {name}")
    return df


def fill_missing_columns(df: DataFrame, defaults: Mapping[str, str] = DEFAULT_FILLS) -> DataFrame:
    """Add each absent column with its default; present columns stay as they are."""
    absent = {c: F.lit(v).cast("string") for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(absent) if absent else df


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column; nulls compare equal.

    Repeats are looked for after the shuffle only, so no task keeps its whole scan split.
    """
    numbered = number_columns(df)
    return numbered.repartition(*numbered.columns).dropDuplicates().toDF(*df.columns)


def drop_null_keys(df: DataFrame, keys: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with a null in any of ``keys``; blank text is not null."""
    return df.na.drop(subset=list(keys))


def normalize_ids(df: DataFrame, columns: Sequence[str] = ("event_id", "player_id")) -> DataFrame:
    """Upper-case and strip surrounding Unicode whitespace from id columns."""
    return df.withColumns({c: normalize_id(F.col(c)) for c in columns})


def trim_categories(df: DataFrame, columns: Sequence[str] = ("event_type", "device_type")) -> DataFrame:
    """Strip surrounding Unicode whitespace from category columns, keeping case."""
    return df.withColumns({c: strip_whitespace(F.col(c)) for c in columns})


def filter_event_types(df: DataFrame, allowed: Sequence[str] = DEFAULT_EVENT_TYPES) -> DataFrame:
    """Keep rows whose event_type is exactly one of ``allowed``."""
    return df.where(F.col("event_type").isin(list(allowed)))


def filter_devices(df: DataFrame, allowed: Sequence[str] = DEFAULT_DEVICES) -> DataFrame:
    """Keep rows whose device_type is exactly one of ``allowed``."""
    return df.where(F.col("device_type").isin(list(allowed)))


def parse_timestamps(df: DataFrame, formats: Sequence[str] = (), column: str = "event_timestamp") -> DataFrame:
    """Replace event time text by its parsed zone-less value; drop invalid rows."""
    parsed = df.withColumn(column, parse_event_time(F.col(column), formats))
    return parsed.where(F.col(column).isNotNull())


def add_date_and_hour(df: DataFrame, column: str = "event_timestamp") -> DataFrame:
    """Append event_date and event_hour derived from the parsed timestamp."""
    return df.withColumns({
        "event_date": event_date(F.col(column)),
        "event_hour": event_hour(F.col(column)),
    })


def earliest_row_key(ts: Column, tie_columns: Sequence[str]) -> Column:
    """Struct ordering rows by timestamp (nulls last), then ``tie_columns``.

    Struct comparison orders fields left to right with nulls first, which
    gives binary string order and nulls-first tie-breaking.
    """
    return F.struct(
        ts.isNull().alias("_ts_missing"),
        ts.alias("_ts"),
        *[F.col(c) for c in tie_columns],
    )


def dedup_event_ids(df: DataFrame, key: str = "event_id", ts: Column | None = None,
                    tie_columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per ``key``: the earliest timestamp, ties by other columns.

    Written as a ``min`` over a struct rather than a ranking window, so the
    shuffle carries one partial minimum per key and map task; a key repeated
    many times never collects its rows in one task.  The struct is both the
    order and the row itself, so each value crosses the shuffle once.
    """
    order_ts = ts if ts is not None else F.col("event_timestamp")
    payload = [c for c in df.columns if c != key]
    ties = list(tie_columns) if tie_columns is not None else payload
    rest = [c for c in payload if c not in ties]
    best = F.min(earliest_row_key(order_ts, [*ties, *rest])).alias("_best")
    return df.groupBy(key).agg(best).select(
        *[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns])


def conform_events(raw: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """Raw event text under the canonical column names, null tokens as nulls.

    Fails if a required column is absent.  Absent optional columns get their
    defaults, an absent location is null.  Other columns pass through, except
    those whose names differ from an event column's only in case: Spark could
    not tell them apart.
    """
    rules = rules or CleaningRules()
    df = standardize_columns(null_tokens(raw, rules.null_tokens), rules.aliases)
    named = [(n, c) for n, c in enumerate(df.columns) if c in EVENT_COLUMNS or c.lower() not in EVENT_COLUMNS]
    if len(named) < len(df.columns):
        df = number_columns(df).select(*[F.col(f"_{n}").alias(c) for n, c in named])
    df = fill_missing_columns(require_columns(df))
    return df if "location" in df.columns else df.withColumn("location", F.lit(None).cast("string"))


def clean_events(raw: DataFrame, rules: CleaningRules | None = None,
                 keep: Sequence[str] = (), drop_repeats: bool = True) -> DataFrame:
    """The cleaning job as one lazy plan over raw event text.

    Steps, in order: rename header aliases, require the key columns, add
    absent optional columns, turn null tokens into nulls, remove exact
    repeats, drop rows missing a key, normalize ids, strip categories, keep
    allowed types and devices, parse the timestamp and derive date and hour.
    With ``rules.dedup_by`` set, one row per that column is kept at the end.
    Rows that normalization makes equal both stay.  Columns named in
    ``keep`` (such as ``source_file``) are carried through and take part in
    the exact-repeat removal, so repeats count once per value of them.
    ``drop_repeats=False`` leaves exact repeats in, for callers that remove
    them another way (a later one-row-per-id step makes them irrelevant).
    On a streaming input the repeat removal is a stateful deduplication
    across all micro-batches.

    Every filter is a function of the raw row alone, and exact repeats share
    their raw row, so filtering before the repeat removal gives the same
    rows as filtering after it.  The plan therefore drops rows with a
    missing key or a type or device off the allow-lists on the map side,
    before the single shuffle of the repeat removal.  The time is parsed
    once, also on the map side, and carried through the shuffle; rows whose
    time does not parse are dropped just after it, so the parse is never
    evaluated twice.
    """
    return clean_conformed(conform_events(raw, rules), rules, keep, drop_repeats)


def clean_conformed(conformed: DataFrame, rules: CleaningRules | None = None,
                    keep: Sequence[str] = (), drop_repeats: bool = True) -> DataFrame:
    """The steps of :func:`clean_events` after :func:`conform_events`."""
    rules = rules or CleaningRules()
    text = conformed.select(*[F.col(c).cast("string").alias(c) for c in EVENT_COLUMNS], *keep)
    valid = (
        text.withColumn("_ts", parse_event_time(F.col("event_timestamp"), rules.timestamp_formats))
        .transform(drop_null_keys)
        .where(strip_whitespace(F.col("event_type")).isin(list(rules.event_types))
               & strip_whitespace(F.col("device_type")).isin(list(rules.devices)))
    )
    if drop_repeats and valid.isStreaming:
        # The state of a stream keeps its keys for good, so it holds digests instead of texts.
        valid = valid.withColumn("_digest", row_digest([*EVENT_COLUMNS, *keep])).dropDuplicates(["_digest"])
    elif drop_repeats:
        # Few rows are repeats, so looking for them before the shuffle as well would only keep a whole scan split in memory.
        valid = valid.repartition(*EVENT_COLUMNS, *keep).dropDuplicates([*EVENT_COLUMNS, *keep])
    df = (
        valid.where(F.col("_ts").isNotNull())
        .transform(normalize_ids)
        .transform(trim_categories)
        .withColumn("event_timestamp", F.col("_ts"))
        .transform(add_date_and_hour)
        .select(*CLEANED_COLUMNS, *keep)
    )
    for key in rules.dedup_by:
        df = dedup_event_ids(df, key=key, tie_columns=[c for c in EVENT_COLUMNS if c != key])
    return df
