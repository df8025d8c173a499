"""Reference SQL stating what the operators return, for DuckDB.

Each constant is one self-contained query over the input tables registered
as views under their own names (``game_events_raw``, ``event_store``,
``file_deliveries``).  The tests run both the Spark operator and the
constant and compare results, so the SQL is written independently of the
Spark code: it spells each rule out directly rather than reusing the
library's expressions.  Shared pieces (null tokens, whitespace, the time
rule) are SQL text built once below.
"""

from __future__ import annotations

from collections.abc import Sequence

# Code points that count as surrounding whitespace when stripping:
# \t..\r, the four information separators, space, NEL, no-break space,
# ogham space, U+2000..U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
_WS_CODES = (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760,
             *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
WS = " || ".join(f"chr({c})" for c in _WS_CODES)

# Whole-field markers of a missing value.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null")
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

RAW_COLUMNS = ("event_id", "player_id", "event_timestamp", "event_type",
               "event_details", "device_type", "location")
EVENT_TYPES_SQL = "'Login', 'Logout', 'LevelComplete', 'InAppPurchase', 'SocialInteraction'"
DEVICES_SQL = "'Android', 'iOS', 'PC'"

_TS_RE = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}):([0-9]{2}:[0-9]{2})"
          r"(\.[0-9]{1,6})? ?(Z|UTC|[+-][0-9]{2}:[0-9]{2})?$")
# Unicode White_Space for the amount pattern (RE2's \s is ASCII only).
_AMOUNT_RE = (r"Amount:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\$([0-9]+\.?[0-9]*)")


def nulled(col: str) -> str:
    """``col`` with whole-field null tokens replaced by NULL."""
    return f"CASE WHEN {col} IN ({_TOKENS_SQL}) THEN NULL ELSE {col} END"


def stripped(expr: str) -> str:
    return f"trim({expr}, {WS})"


def parsed_time(expr: str) -> str:
    """Timestamp of event time text by the accepted ISO-like rule, else NULL."""
    s = stripped(expr)

    def part(i: int) -> str:
        return f"regexp_extract({s}, '{_TS_RE}', {i})"

    return (
        f"CASE WHEN regexp_matches({s}, '{_TS_RE}') AND CAST({part(2)} AS INTEGER) <= 23 "
        f"THEN try_cast({part(1)} || ' ' || {part(2)} || ':' || {part(3)} || {part(4)} AS TIMESTAMP) END"
    )


def amount_decimal(expr: str) -> str:
    """Exact payload amount as DECIMAL(24,6), 0 when absent or null."""
    m = f"regexp_extract({expr}, '{_AMOUNT_RE}', 1)"
    return f"coalesce(try_cast(nullif({m}, '') AS DECIMAL(24,6)), CAST(0 AS DECIMAL(24,6)))"


def _clean_ctes(source: str = "game_events_raw", event_types: str = EVENT_TYPES_SQL,
                extra: Sequence[str] = ()) -> str:
    """CTEs ending in ``cleaned``: the cleaning rule applied to ``source``."""
    keep = "".join(f", {c}" for c in extra)
    tokens = ", ".join(f"{nulled(c)} AS {c}" for c in RAW_COLUMNS)
    return f"""
tok AS (SELECT {tokens}{keep} FROM {source}),
dist AS (SELECT DISTINCT * FROM tok),
keyed AS (SELECT * FROM dist WHERE event_id IS NOT NULL AND player_id IS NOT NULL
          AND event_timestamp IS NOT NULL AND event_type IS NOT NULL),
norm AS (SELECT {stripped('upper(event_id)')} AS event_id, {stripped('upper(player_id)')} AS player_id,
                event_timestamp, {stripped('event_type')} AS event_type, event_details,
                {stripped('device_type')} AS device_type, location{keep} FROM keyed),
allowed AS (SELECT * FROM norm WHERE event_type IN ({event_types}) AND device_type IN ({DEVICES_SQL})),
timed AS (SELECT event_id, player_id, {parsed_time('event_timestamp')} AS event_timestamp, event_type,
                 event_details, device_type, location{keep} FROM allowed),
cleaned AS (SELECT event_id, player_id, event_timestamp, event_type, event_details, device_type,
                   location, CAST(event_timestamp AS DATE) AS event_date,
                   CAST(hour(event_timestamp) AS INTEGER) AS event_hour{keep}
            FROM timed WHERE event_timestamp IS NOT NULL)"""


CLEANED_COLS = ("event_id, player_id, event_timestamp, event_type, event_details, device_type, "
                "location, event_date, event_hour")

CLEAN_EVENTS_SQL = f"WITH {_clean_ctes()}\nSELECT {CLEANED_COLS} FROM cleaned"

CLEANING_STATS_SQL = f"""WITH {_clean_ctes()},
t AS (SELECT count(*) AS total FROM game_events_raw),
k AS (SELECT count(*) AS kept FROM cleaned)
SELECT CAST(total AS BIGINT) AS total, CAST(kept AS BIGINT) AS kept,
       CASE WHEN total = 0 THEN NULL ELSE CAST(kept AS DOUBLE) / total END AS kept_ratio
FROM t, k"""

_ID_DEDUP_BODY = f"""ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY
    event_timestamp NULLS LAST, player_id NULLS FIRST, event_type NULLS FIRST,
    event_details NULLS FIRST, device_type NULLS FIRST, location NULLS FIRST) AS rn FROM cleaned),
deduped AS (SELECT {CLEANED_COLS} FROM ranked WHERE rn = 1)"""

CLEAN_EVENTS_ID_DEDUP_SQL = f"WITH {_clean_ctes()},\n{_ID_DEDUP_BODY}\nSELECT * FROM deduped"

CLEAN_EVENTS_BY_RULE_TABLE_SQL = CLEAN_EVENTS_SQL

NULL_TOKENS_SQL = "SELECT " + ", ".join(
    f"{nulled(c)} AS {c}" for c in (*RAW_COLUMNS, "source_file")) + " FROM game_events_raw"

DROP_NULL_KEYS_SQL = """SELECT * FROM game_events_raw WHERE event_id IS NOT NULL AND player_id IS NOT NULL
AND event_timestamp IS NOT NULL AND event_type IS NOT NULL"""

DEDUP_ROWS_SQL = "SELECT DISTINCT " + ", ".join(RAW_COLUMNS) + " FROM game_events_raw"

NORMALIZE_IDS_SQL = f"""SELECT {stripped('upper(event_id)')} AS event_id, {stripped('upper(player_id)')} AS player_id,
event_timestamp, event_type, event_details, device_type, location, source_file FROM game_events_raw"""

TRIM_CATEGORIES_SQL = f"""SELECT event_id, player_id, event_timestamp, {stripped('event_type')} AS event_type,
event_details, {stripped('device_type')} AS device_type, location, source_file FROM game_events_raw"""

FILTER_EVENT_TYPES_SQL = f"SELECT * FROM game_events_raw WHERE event_type IN ({EVENT_TYPES_SQL})"

FILTER_DEVICES_SQL = f"SELECT * FROM game_events_raw WHERE device_type IN ({DEVICES_SQL})"

PARSE_TIMESTAMPS_SQL = f"""SELECT * FROM (SELECT event_id, player_id, {parsed_time('event_timestamp')} AS event_timestamp,
event_type, event_details, device_type, location, source_file FROM game_events_raw) WHERE event_timestamp IS NOT NULL"""

EVENT_DATE_SQL = f"""SELECT ts_text, CAST({parsed_time('ts_text')} AS DATE) AS event_date
FROM (SELECT DISTINCT event_timestamp AS ts_text FROM game_events_raw WHERE event_timestamp IS NOT NULL)"""

EVENT_HOUR_SQL = f"""SELECT ts_text, CAST(hour({parsed_time('ts_text')}) AS INTEGER) AS event_hour
FROM (SELECT DISTINCT event_timestamp AS ts_text FROM game_events_raw WHERE event_timestamp IS NOT NULL)"""

PURCHASE_AMOUNT_SQL = f"""SELECT event_details, CAST({amount_decimal('event_details')} AS DOUBLE) AS amount
FROM (SELECT DISTINCT event_details FROM game_events_raw WHERE event_details IS NOT NULL)"""

# Stored-table analytics ---------------------------------------------------------

READ_EVENT_TABLE_SQL = "SELECT * FROM event_store"

ANALYTICS_COLS = ("event_id, player_id, event_timestamp, event_type, event_details, device_type, "
                  "location, purchase_amount, event_date, event_hour")

ANALYTICS_VIEW_SQL = f"""SELECT event_id, player_id, event_timestamp, event_type, event_details, device_type,
location, purchase_amount, CAST({parsed_time('event_timestamp')} AS DATE) AS event_date,
CAST(hour({parsed_time('event_timestamp')}) AS INTEGER) AS event_hour FROM event_store"""

_TIMESTAMPED = f"""ts AS (SELECT event_id, player_id, {parsed_time('event_timestamp')} AS event_timestamp,
    event_type, event_details, device_type, location, purchase_amount FROM event_store
    WHERE event_timestamp IS NOT NULL),
ev AS (SELECT event_id, player_id, event_timestamp, event_type, event_details, device_type, location,
    purchase_amount, CAST(event_timestamp AS DATE) AS event_date,
    CAST(hour(event_timestamp) AS INTEGER) AS event_hour FROM ts)"""

TIMESTAMPED_EVENTS_SQL = f"WITH {_TIMESTAMPED}\nSELECT * FROM ev"

PURCHASE_EVENTS_SQL = f"""WITH {_TIMESTAMPED}
SELECT event_id, player_id, event_timestamp, event_type, event_details, device_type, location,
CAST({amount_decimal('event_details')} AS DOUBLE) AS purchase_amount, event_date, event_hour
FROM ev WHERE event_type = 'InAppPurchase'"""

SOCIAL_EVENTS_SQL = f"WITH {_TIMESTAMPED}\nSELECT * FROM ev WHERE event_type = 'SocialInteraction'"

DAILY_ACTIVE_USERS_SQL = f"""WITH {_TIMESTAMPED}
SELECT event_date AS date, CAST(count(DISTINCT player_id) AS BIGINT) AS dau
FROM ev WHERE event_date IS NOT NULL GROUP BY event_date"""

_SPANS = f"""{_TIMESTAMPED},
spans AS (SELECT player_id, event_date AS date_only, min(event_timestamp) AS first_ts,
    max(event_timestamp) AS last_ts, CAST(count(event_timestamp) AS BIGINT) AS events
    FROM ev WHERE event_date IS NOT NULL AND player_id IS NOT NULL GROUP BY player_id, event_date),
sess AS (SELECT player_id, date_only,
    CAST(greatest(epoch_us(last_ts) - epoch_us(first_ts), 60000000) AS BIGINT) AS micros
    FROM spans WHERE events > 1)"""

PLAYER_DAY_SPANS_SQL = f"WITH {_SPANS}\nSELECT * FROM spans"

MINUTES_BETWEEN_SQL = f"""WITH {_SPANS}
SELECT player_id, date_only, CAST(epoch_us(last_ts) - epoch_us(first_ts) AS DOUBLE) / 60000000.0::DOUBLE AS minutes
FROM spans"""

SESSION_DURATIONS_SQL = f"""WITH {_SPANS}
SELECT player_id, date_only, CAST(micros AS DOUBLE) / 60000000.0::DOUBLE AS duration_minutes FROM sess"""

AVG_SESSION_DURATION_SQL = f"""WITH {_SPANS}
SELECT date_only AS date, CAST(sum(micros) AS DOUBLE) / count(*) / 60000000.0::DOUBLE AS avg_duration
FROM sess GROUP BY date_only"""

DAILY_SESSION_COUNT_SQL = f"""WITH {_SPANS}
SELECT date_only AS date, CAST(count(*) AS BIGINT) AS sessions FROM sess GROUP BY date_only"""

DAILY_REVENUE_SQL = f"""WITH {_TIMESTAMPED}
SELECT event_date AS date, CAST(sum({amount_decimal('event_details')}) AS DOUBLE) AS revenue
FROM ev WHERE event_type = 'InAppPurchase' AND event_date IS NOT NULL GROUP BY event_date"""

DAILY_SOCIAL_COUNT_SQL = f"""WITH {_TIMESTAMPED}
SELECT event_date AS date, CAST(count(*) AS BIGINT) AS social_count
FROM ev WHERE event_type = 'SocialInteraction' AND event_date IS NOT NULL GROUP BY event_date"""

SOCIAL_PER_SESSION_SQL = f"""WITH {_SPANS},
soc AS (SELECT event_date AS date, count(*) AS social_count FROM ev
        WHERE event_type = 'SocialInteraction' AND event_date IS NOT NULL GROUP BY event_date),
ses AS (SELECT date_only AS date, count(*) AS sessions FROM sess GROUP BY date_only)
SELECT soc.date, CAST(social_count AS DOUBLE) / sessions AS social_per_session
FROM soc JOIN ses ON soc.date = ses.date"""


def _four_series(events_cte: str, keys: Sequence[str] = ()) -> str:
    """The stacked four daily series over a CTE ``e`` of parsed events.

    ``e`` needs player_id, event_timestamp, event_type, event_details and
    event_date; ``keys`` split every series.
    """
    k = "".join(f"{c}, " for c in keys)
    join_keys = " AND ".join([f"d.{c} IS NOT DISTINCT FROM s.{c}" for c in keys] + ["d.date = s.date"])
    return f"""{events_cte},
pd AS (SELECT {k}player_id, event_date AS date, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts,
       count(event_timestamp) AS n FROM e WHERE event_date IS NOT NULL AND player_id IS NOT NULL
       GROUP BY {k}player_id, event_date),
sess AS (SELECT {k}date, count(*) AS sessions,
         sum(CAST(greatest(epoch_us(last_ts) - epoch_us(first_ts), 60000000) AS BIGINT)) AS micros
         FROM pd WHERE n > 1 GROUP BY {k}date),
dau AS (SELECT {k}date, count(*) AS dau FROM pd GROUP BY {k}date),
rev AS (SELECT {k}event_date AS date, sum({amount_decimal('event_details')}) AS revenue FROM e
        WHERE event_type = 'InAppPurchase' AND event_date IS NOT NULL GROUP BY {k}event_date),
soc AS (SELECT {k}event_date AS date, count(*) AS social FROM e
        WHERE event_type = 'SocialInteraction' AND event_date IS NOT NULL GROUP BY {k}event_date)
SELECT {k}'dau' AS metric, date, CAST(dau AS DOUBLE) AS value FROM dau
UNION ALL SELECT {k}'duration', date, CAST(micros AS DOUBLE) / sessions / 60000000.0::DOUBLE FROM sess
UNION ALL SELECT {k}'revenue', date, CAST(revenue AS DOUBLE) FROM rev
UNION ALL SELECT {''.join(f's.{c}, ' for c in keys)}'social', s.date, CAST(d.social AS DOUBLE) / s.sessions
          FROM soc d JOIN sess s ON {join_keys}"""


DAILY_METRICS_SQL = "WITH " + _four_series(f"{_TIMESTAMPED},\ne AS (SELECT * FROM ev)")

PLAYER_DAY_SUMMARY_SQL = f"""WITH {_TIMESTAMPED}
SELECT player_id, event_date, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts,
CAST(count(*) AS BIGINT) AS events,
CAST(count(*) FILTER (WHERE event_type = 'InAppPurchase') AS BIGINT) AS purchases,
CAST(coalesce(sum({amount_decimal('event_details')}) FILTER (WHERE event_type = 'InAppPurchase'), 0) AS DOUBLE) AS revenue,
CAST(count(*) FILTER (WHERE event_type = 'SocialInteraction') AS BIGINT) AS social
FROM ev WHERE event_date IS NOT NULL GROUP BY player_id, event_date"""

DAILY_MONETIZATION_SQL = f"""WITH {_TIMESTAMPED},
pd AS (SELECT player_id, event_date AS date,
    count(*) FILTER (WHERE event_type = 'InAppPurchase') AS purchases,
    sum({amount_decimal('event_details')}) FILTER (WHERE event_type = 'InAppPurchase') AS revenue
    FROM ev WHERE event_date IS NOT NULL GROUP BY player_id, event_date),
d AS (SELECT date, count(player_id) AS dau,
    count(*) FILTER (WHERE player_id IS NOT NULL AND purchases > 0) AS paying_users,
    sum(purchases) AS purchases, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue
    FROM pd GROUP BY date)
SELECT date, CAST(dau AS BIGINT) AS dau, CAST(paying_users AS BIGINT) AS paying_users,
CAST(purchases AS BIGINT) AS purchases, revenue,
CASE WHEN dau > 0 THEN revenue / dau END AS arpdau,
CASE WHEN paying_users > 0 THEN revenue / paying_users END AS arppu,
CASE WHEN dau > 0 THEN CAST(paying_users AS DOUBLE) / dau END AS conversion FROM d"""

DEDUP_EVENT_IDS_SQL = f"""WITH r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY
    {parsed_time('event_timestamp')} NULLS LAST, player_id NULLS FIRST, event_type NULLS FIRST,
    event_details NULLS FIRST, device_type NULLS FIRST, location NULLS FIRST,
    purchase_amount NULLS FIRST, event_date NULLS FIRST, event_hour NULLS FIRST,
    event_timestamp NULLS FIRST) AS rn FROM event_store)
SELECT {ANALYTICS_COLS} FROM r WHERE rn = 1"""

EVENT_STORE_DRIFT_AUDIT_SQL = f"""WITH a AS (SELECT event_id, event_date AS stored_date,
    CAST({parsed_time('event_timestamp')} AS DATE) AS computed_date,
    event_hour AS stored_hour, CAST(hour({parsed_time('event_timestamp')}) AS INTEGER) AS computed_hour,
    purchase_amount AS stored_amount,
    CASE WHEN event_type = 'InAppPurchase' THEN CAST({amount_decimal('event_details')} AS DOUBLE) END AS computed_amount,
    event_type = 'InAppPurchase' AS is_purchase FROM event_store)
SELECT event_id, stored_date, computed_date, stored_hour, computed_hour, stored_amount, computed_amount
FROM a WHERE stored_date IS DISTINCT FROM computed_date OR stored_hour IS DISTINCT FROM computed_hour
   OR (coalesce(is_purchase, false) AND stored_amount IS DISTINCT FROM computed_amount)"""

REPAIR_EVENT_STORE_SQL = f"""SELECT event_id, player_id, event_timestamp, event_type, event_details, device_type,
location, CASE WHEN event_type = 'InAppPurchase' THEN CAST({amount_decimal('event_details')} AS DOUBLE)
ELSE purchase_amount END AS purchase_amount,
CAST({parsed_time('event_timestamp')} AS DATE) AS event_date,
CAST(hour({parsed_time('event_timestamp')}) AS INTEGER) AS event_hour FROM event_store"""

# Reports over cleaned events -------------------------------------------------------

RAW_TO_DAILY_METRICS_SQL = "WITH " + _four_series(f"{_clean_ctes()},\ne AS (SELECT * FROM cleaned)")

DAILY_METRICS_BY_DEVICE_SQL = "WITH " + _four_series(
    f"{_clean_ctes()},\ne AS (SELECT * FROM cleaned)", keys=("device_type",))

HOURLY_EVENT_COUNTS_SQL = f"""WITH {_clean_ctes()}
SELECT event_date, event_hour, event_type, CAST(count(*) AS BIGINT) AS events,
CAST(count(DISTINCT player_id) AS BIGINT) AS players FROM cleaned GROUP BY event_date, event_hour, event_type"""

DAILY_ACTIVE_USERS_BY_DEVICE_SQL = f"""WITH {_clean_ctes()}
SELECT event_date, device_type, CAST(count(DISTINCT player_id) AS BIGINT) AS dau
FROM cleaned GROUP BY event_date, device_type"""

DAILY_REVENUE_BY_LOCATION_SQL = f"""WITH {_clean_ctes()}
SELECT event_date, location, CAST(sum({amount_decimal('event_details')}) AS DOUBLE) AS revenue,
CAST(count(*) AS BIGINT) AS purchases FROM cleaned WHERE event_type = 'InAppPurchase'
GROUP BY event_date, location"""

TOP_PLAYERS_BY_EVENTS_SQL = f"""WITH {_clean_ctes()},
p AS (SELECT player_id, count(*) AS events, count(DISTINCT event_date) AS active_days FROM cleaned GROUP BY player_id),
t AS (SELECT count(*) AS total FROM cleaned),
r AS (SELECT *, row_number() OVER (ORDER BY events DESC, player_id ASC) AS rank FROM p)
SELECT CAST(rank AS INTEGER) AS rank, player_id, CAST(events AS BIGINT) AS events,
CAST(active_days AS BIGINT) AS active_days, CAST(events AS DOUBLE) / total AS share
FROM r, t WHERE rank <= 20"""

PLAYER_LIFETIME_SUMMARY_SQL = f"""WITH {_clean_ctes()},
days AS (SELECT player_id, event_date, count(*) AS n FROM cleaned GROUP BY player_id, event_date),
s AS (SELECT player_id, count(*) FILTER (WHERE n > 1) AS sessions FROM days GROUP BY player_id)
SELECT c.player_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
CAST(count(DISTINCT event_date) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS events,
CAST(any_value(s.sessions) AS BIGINT) AS sessions,
CAST(count(*) FILTER (WHERE event_type = 'InAppPurchase') AS BIGINT) AS purchases,
CAST(coalesce(sum({amount_decimal('event_details')}) FILTER (WHERE event_type = 'InAppPurchase'), 0) AS DOUBLE) AS revenue,
CAST(count(DISTINCT device_type) AS BIGINT) AS devices
FROM cleaned c JOIN s ON c.player_id = s.player_id GROUP BY c.player_id"""

RETENTION_BY_FIRST_DAY_SQL = f"""WITH {_clean_ctes()},
a AS (SELECT DISTINCT player_id, event_date FROM cleaned),
f AS (SELECT player_id, min(event_date) AS first_date FROM a GROUP BY player_id)
SELECT f.first_date, CAST(count(DISTINCT f.player_id) AS BIGINT) AS players,
CAST(count(*) FILTER (WHERE a.event_date = f.first_date + 1) AS BIGINT) AS day1,
CAST(count(*) FILTER (WHERE a.event_date = f.first_date + 7) AS BIGINT) AS day7
FROM f JOIN a ON f.player_id = a.player_id GROUP BY f.first_date"""

DUPLICATE_EVENT_REPORT_SQL = f"""WITH {_clean_ctes()}
SELECT event_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT player_id) AS BIGINT) AS players,
min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts,
CAST(epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp)) AS DOUBLE) / 1e6 AS spread_seconds,
count(DISTINCT (coalesce(event_type, chr(0) || 'n'), coalesce(event_details, chr(0) || 'n'),
                coalesce(device_type, chr(0) || 'n'), coalesce(location, chr(0) || 'n'))) = 1 AS same_payload
FROM cleaned GROUP BY event_id HAVING count(*) > 1"""

_SEQUENCED = f"""{_clean_ctes()},
seq AS (SELECT {CLEANED_COLS}, CAST(row_number() OVER (PARTITION BY player_id ORDER BY
    event_timestamp NULLS FIRST, event_id NULLS FIRST, event_type NULLS FIRST, event_details NULLS FIRST,
    device_type NULLS FIRST, location NULLS FIRST) - 1 AS BIGINT) AS event_seq FROM cleaned),
lab AS (SELECT event_id, player_id, event_timestamp,
    CASE WHEN event_seq = 0 THEN 'Login'
         WHEN event_seq = max(event_seq) OVER (PARTITION BY player_id) THEN 'Logout'
         ELSE event_type END AS event_type,
    event_details, device_type, location, event_date, event_hour, event_seq FROM seq),
ids AS (SELECT 'E' || CAST(row_number() OVER (ORDER BY player_id NULLS FIRST, event_seq) - 1 AS VARCHAR)
    AS new_event_id, player_id, event_seq, event_id AS source_event_id FROM seq)"""

SEQUENCE_PLAYER_EVENTS_SQL = f"WITH {_SEQUENCED}\nSELECT * FROM seq"

LABEL_PLAYER_BOUNDARIES_SQL = f"WITH {_SEQUENCED}\nSELECT * FROM lab"

ASSIGN_EVENT_IDS_SQL = f"WITH {_SEQUENCED}\nSELECT * FROM ids"

RELABEL_AND_RENUMBER_EVENTS_SQL = f"""WITH {_SEQUENCED}
SELECT ids.new_event_id AS event_id, lab.player_id, strftime(lab.event_timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp,
lab.event_type AS type, lab.event_details AS details, lab.device_type AS device, lab.location AS country
FROM lab JOIN ids ON lab.player_id = ids.player_id AND lab.event_seq = ids.event_seq"""

SESSIONS_BY_IDLE_GAP_SQL = f"""WITH {_clean_ctes()},
{_ID_DEDUP_BODY},
g AS (SELECT player_id, event_id, event_type, event_timestamp,
      lag(event_timestamp) OVER (PARTITION BY player_id ORDER BY event_timestamp, event_id) AS prev
      FROM deduped),
m AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(event_timestamp) - epoch_us(prev) > 1800000000
      THEN 1 ELSE 0 END AS starts FROM g),
n AS (SELECT *, sum(starts) OVER (PARTITION BY player_id ORDER BY event_timestamp, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM m)
SELECT player_id, CAST(session_no AS BIGINT) AS session_no, min(event_timestamp) AS session_start,
max(event_timestamp) AS session_end, CAST(count(*) AS BIGINT) AS events,
CAST(epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp)) AS DOUBLE) / 60000000.0::DOUBLE AS duration_minutes,
coalesce(arg_min(event_type, (event_timestamp, event_id)) = 'Login', false) AS opened_by_login
FROM n GROUP BY player_id, session_no"""

SESSION_TABLE_SQL = f"""WITH {_clean_ctes()},
pd AS (SELECT player_id, event_date AS date_only, min(event_timestamp) AS f, max(event_timestamp) AS l,
       count(*) AS n FROM cleaned GROUP BY player_id, event_date)
SELECT player_id, date_only, CAST(greatest(epoch_us(l) - epoch_us(f), 60000000) AS DOUBLE) / 60000000.0::DOUBLE
AS duration_minutes FROM pd WHERE n > 1"""

# Delivery and cleaning quality -------------------------------------------------------

CLEANING_STATS_PER_FILE_SQL = f"""WITH {_clean_ctes(extra=('source_file',))},
t AS (SELECT source_file, count(*) AS total FROM game_events_raw GROUP BY source_file),
k AS (SELECT source_file, count(*) AS kept FROM cleaned GROUP BY source_file)
SELECT t.source_file, CAST(total AS BIGINT) AS total, CAST(coalesce(kept, 0) AS BIGINT) AS kept,
CAST(coalesce(kept, 0) AS DOUBLE) / total AS kept_ratio
FROM t LEFT JOIN k ON t.source_file = k.source_file"""

DELIVERY_RECONCILIATION_SQL = """WITH d AS (SELECT file_name, count(*) AS deliveries,
    CASE WHEN count(row_count) = count(*) THEN sum(row_count) END AS reported_rows
    FROM file_deliveries GROUP BY file_name),
f AS (SELECT source_file AS file_name, count(*) AS rows_found FROM game_events_raw GROUP BY source_file),
n AS (SELECT file_name FROM d UNION SELECT file_name FROM f)
SELECT n.file_name, CAST(coalesce(d.deliveries, 0) AS BIGINT) AS deliveries,
CAST(d.reported_rows AS BIGINT) AS reported_rows, CAST(coalesce(f.rows_found, 0) AS BIGINT) AS rows_found,
d.reported_rows = coalesce(f.rows_found, 0) AS matches
FROM n LEFT JOIN d ON n.file_name = d.file_name LEFT JOIN f ON n.file_name = f.file_name"""

LATE_ARRIVAL_PROFILE_SQL = f"""WITH a AS (SELECT file_name, min(arrived_at) AS arrived_at FROM file_deliveries GROUP BY file_name),
r AS (SELECT source_file, {parsed_time('event_timestamp')} AS ts FROM game_events_raw),
j AS (SELECT CAST(ts AS DATE) AS event_date,
      CAST(epoch_us(CAST(a.arrived_at AS TIMESTAMP)) - epoch_us(ts) AS DOUBLE) / 3600000000.0::DOUBLE AS h
      FROM r JOIN a ON r.source_file = a.file_name WHERE ts IS NOT NULL)
SELECT event_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE h > 24.0) AS BIGINT) AS late_rows,
max(h) AS max_lateness_hours FROM j GROUP BY event_date"""

REJECTED_ROWS_BY_REASON_SQL = f"""WITH tok AS (SELECT {', '.join(f'{nulled(c)} AS {c}' for c in RAW_COLUMNS)} FROM game_events_raw),
g AS (SELECT {', '.join(RAW_COLUMNS)}, count(*) AS copies FROM tok GROUP BY ALL),
c AS (SELECT copies, CASE
    WHEN event_id IS NULL OR player_id IS NULL OR event_timestamp IS NULL OR event_type IS NULL THEN 'null_key'
    WHEN {stripped('event_type')} NOT IN ({EVENT_TYPES_SQL}) THEN 'event_type'
    WHEN device_type IS NULL OR {stripped('device_type')} NOT IN ({DEVICES_SQL}) THEN 'device_type'
    WHEN {parsed_time('event_timestamp')} IS NULL THEN 'timestamp' END AS reason FROM g),
u AS (SELECT 'duplicate' AS reason, copies - 1 AS n FROM c UNION ALL SELECT reason, 1 FROM c WHERE reason IS NOT NULL)
SELECT reason, CAST(sum(n) AS BIGINT) AS rows FROM u GROUP BY reason HAVING sum(n) > 0"""

# Every rejected raw row with its reason; among exact repeats the copy in the
# smallest source file is the first one and the others are duplicates.
QUARANTINE_REJECTED_ROWS_SQL = f"""WITH tok AS (SELECT {', '.join(f'{nulled(c)} AS {c}' for c in RAW_COLUMNS)},
    source_file FROM game_events_raw),
r AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(RAW_COLUMNS)} ORDER BY source_file) AS rn FROM tok),
c AS (SELECT *, CASE WHEN rn > 1 THEN 'duplicate'
    WHEN event_id IS NULL OR player_id IS NULL OR event_timestamp IS NULL OR event_type IS NULL THEN 'null_key'
    WHEN {stripped('event_type')} NOT IN ({EVENT_TYPES_SQL}) THEN 'event_type'
    WHEN device_type IS NULL OR {stripped('device_type')} NOT IN ({DEVICES_SQL}) THEN 'device_type'
    WHEN {parsed_time('event_timestamp')} IS NULL THEN 'timestamp' END AS reason FROM r)
SELECT {', '.join(RAW_COLUMNS)}, source_file, reason FROM c WHERE reason IS NOT NULL"""

ROLLING_ACTIVE_USERS_SQL = f"""WITH {_clean_ctes()},
a AS (SELECT DISTINCT player_id, event_date FROM cleaned),
d AS (SELECT DISTINCT event_date AS date FROM cleaned),
n AS (SELECT d.date, count(DISTINCT player_id) FILTER (WHERE event_date = d.date) AS dau,
    count(DISTINCT player_id) FILTER (WHERE event_date >= d.date - 6) AS wau, count(DISTINCT player_id) AS mau
    FROM d JOIN a ON a.event_date BETWEEN d.date - 29 AND d.date GROUP BY d.date)
SELECT *, dau / mau AS stickiness FROM n"""

COHORT_REVENUE_SQL = f"""WITH {_clean_ctes()},
{_ID_DEDUP_BODY},
f AS (SELECT player_id, min(event_date) AS first_date FROM deduped GROUP BY player_id),
c AS (SELECT first_date, count(*) AS players FROM f GROUP BY first_date),
r AS (SELECT first_date, CAST(event_date - first_date AS INTEGER) AS day_no,
    CAST(sum({amount_decimal('event_details')}) AS DOUBLE) AS revenue
    FROM deduped JOIN f USING (player_id) WHERE event_type = 'InAppPurchase' GROUP BY ALL),
s AS (SELECT first_date, day_no, players, revenue,
    sum(revenue) OVER (PARTITION BY first_date ORDER BY day_no) AS cumulative_revenue FROM r JOIN c USING (first_date))
SELECT *, cumulative_revenue / players AS revenue_per_player FROM s"""


def _integer_after(marker: str) -> str:
    rest = f"substr(event_details, strpos(event_details, '{marker}') + {len(marker)})"
    space = _AMOUNT_RE[len("Amount:"):_AMOUNT_RE.index("*") + 1]
    found = f"regexp_extract({rest}, '^{space}([0-9]{{1,18}})([^0-9]|$)', 1)"
    return f"CASE WHEN strpos(event_details, '{marker}') > 0 THEN try_cast(nullif({found}, '') AS BIGINT) END"


LEVEL_PROGRESSION_SQL = f"""WITH {_clean_ctes()},
{_ID_DEDUP_BODY},
l AS (SELECT player_id, {_integer_after('Level:')} AS level, {_integer_after('Score:')} AS score
    FROM deduped WHERE event_type = 'LevelComplete'),
h AS (SELECT player_id, max(level) AS highest FROM l GROUP BY player_id)
SELECT level, count(DISTINCT player_id) AS players, count(*) AS completions,
count(DISTINCT player_id) FILTER (WHERE level = highest) AS stopped, max(score) AS best_score, avg(score) AS mean_score
FROM l JOIN h USING (player_id) WHERE level IS NOT NULL GROUP BY level"""

CONSOLIDATE_EVENT_HISTORY_SQL = f"""WITH sources AS (SELECT {', '.join(RAW_COLUMNS)}, false AS stored FROM game_events_raw
    UNION ALL SELECT {', '.join(RAW_COLUMNS)}, true FROM event_store),
{_clean_ctes(source='sources', extra=('stored',)).lstrip()},
{_ID_DEDUP_BODY},
held AS (SELECT event_id, bool_or(stored) AS in_store, bool_or(NOT stored) AS in_raw FROM cleaned GROUP BY event_id)
SELECT deduped.*, in_store, in_raw FROM deduped JOIN held USING (event_id)"""

WEEKLY_PLAYER_FLOW_SQL = f"""WITH {_clean_ctes()},
w AS (SELECT DISTINCT player_id, CAST(date_trunc('week', event_date) AS DATE) AS week_start FROM cleaned),
firsts AS (SELECT player_id, min(week_start) AS first_week FROM w GROUP BY player_id),
weeks AS (SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM w),
active AS (SELECT w.week_start, count(*) AS active, count(*) FILTER (WHERE w.week_start = first_week) AS new_players,
    count(*) FILTER (WHERE (w.player_id, CAST(w.week_start - INTERVAL 7 DAY AS DATE)) IN (SELECT (player_id, week_start) FROM w)) AS retained
    FROM w JOIN firsts USING (player_id) GROUP BY w.week_start),
filled AS (SELECT week_start, coalesce(active, 0) AS active, coalesce(new_players, 0) AS new_players, coalesce(retained, 0) AS retained
    FROM weeks LEFT JOIN active USING (week_start))
SELECT week_start, active, new_players, retained, active - new_players - retained AS returned,
coalesce(lag(active) OVER (ORDER BY week_start), 0) - retained AS lost FROM filled"""

REVENUE_BY_LEVEL_REACHED_SQL = f"""WITH {_clean_ctes()},
{_ID_DEDUP_BODY},
l AS (SELECT player_id, event_timestamp AS reached, {_integer_after('Level:')} AS level FROM deduped WHERE event_type = 'LevelComplete'),
p AS (SELECT row_number() OVER () AS n, player_id, event_timestamp, {amount_decimal('event_details')} AS amount
    FROM deduped WHERE event_type = 'InAppPurchase'),
r AS (SELECT n, p.player_id, any_value(event_timestamp) AS bought, any_value(amount) AS amount, max(level) AS level
    FROM p LEFT JOIN l ON l.player_id = p.player_id AND reached <= event_timestamp GROUP BY n, p.player_id),
f AS (SELECT *, min(bought) OVER (PARTITION BY player_id) AS first FROM r)
SELECT level, count(*) AS purchases, count(DISTINCT player_id) AS buyers,
count(DISTINCT player_id) FILTER (WHERE bought = first) AS first_buyers, CAST(sum(amount) AS DOUBLE) AS revenue FROM f GROUP BY level"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""WITH {_clean_ctes()},
{_ID_DEDUP_BODY},
i AS (SELECT DISTINCT player_id, {stripped("split_part(substr(event_details, strpos(event_details, 'Item:') + 5), ',', 1)")} AS item
    FROM deduped WHERE event_type = 'InAppPurchase' AND strpos(event_details, 'Item:') > 0),
b AS (SELECT * FROM i WHERE item <> ''),
n AS (SELECT item, count(*) AS buyers FROM b GROUP BY item),
pairs AS (SELECT x.item AS item_a, y.item AS item_b, count(*) AS buyers_both FROM b x JOIN b y USING (player_id) WHERE x.item < y.item GROUP BY ALL)
SELECT item_a, item_b, na.buyers AS buyers_a, nb.buyers AS buyers_b, buyers_both,
buyers_both * (SELECT CAST(count(DISTINCT player_id) AS DOUBLE) FROM b) / (na.buyers * nb.buyers) AS lift
FROM pairs JOIN n na ON na.item = item_a JOIN n nb ON nb.item = item_b"""
