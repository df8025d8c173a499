"""Column expressions shared by the cleaning and metrics jobs.

Every function here returns a native Spark ``Column`` so that the work stays
inside whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII controls \t..\r,
# the four information separators, space, NEL, no-break space, ogham space,
# the en/em space block U+2000..U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Whole-field markers that raw CSV exports use for a missing value
# (the pandas read_csv default list); compared exactly, case-sensitive.
DEFAULT_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Accepted event time text: date, space or T, time, optional 1-6 digit
# fraction, optional zone designator (Z, UTC, +HH:MM, -HH:MM) after at most
# one space.  Group 1 is the date, group 2 the time with its fraction; the
# zone is matched so that it can be ignored.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
    r" ?(?:Z|UTC|[+-][0-9]{2}:[0-9]{2})?$"
)

# First "Amount:" followed by optional whitespace, "$", ASCII digits and an
# optional fraction.  (?U) makes \s cover Unicode spaces such as U+3000.
AMOUNT_PATTERN = r"(?U)Amount:\s*\$([0-9]+\.?[0-9]*)"

# Amounts below 10^20 with up to 12 decimals; sums of them still have six digits to spare.
AMOUNT_TYPE = "decimal(32,12)"

MICROS_PER_MINUTE = 60_000_000
EPOCH = "1970-01-01 00:00:00"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, keeping inner text."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def normalize_id(col: Column) -> Column:
    """Upper-case (full Unicode mapping), then strip surrounding whitespace."""
    return strip_whitespace(F.upper(col))


def null_if_token(col: Column, tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> Column:
    """Null when the whole value equals one of ``tokens``; else the value."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def parse_event_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse event time text into a zone-less timestamp, null when invalid.

    The default rule takes ISO-like text (space or ``T``, optional fraction up
    to microseconds, optional zone designator that is ignored).  Impossible
    calendar values give null.  ``formats`` are extra datetime patterns tried
    in order after the default rule, e.g. ``"yyyy/MM/dd HH:mm:ss"``; they name
    no zone.

    Two regex extractions do all the matching: an empty date group means the
    text does not match, so no separate match test is needed.
    """
    s = strip_whitespace(text)
    day = F.regexp_extract(s, TIMESTAMP_PATTERN, 1)
    clock = F.regexp_extract(s, TIMESTAMP_PATTERN, 2)
    parsed = F.when(day != "", F.concat(day, F.lit(" "), clock).try_cast("timestamp_ntz"))
    return F.coalesce(parsed, *[_parse_layout(s, fmt) for fmt in formats]) if formats else parsed


def _layout_form(layout: str) -> str | None:
    """A pattern for text with every field of ``layout`` in digits at full width; None if it has other fields."""
    fields = re.split(r"([A-Za-z]+)", layout)
    if any(set(f) > {f[0]} or f[0] not in "yMdHmsS" or f.startswith("MMM") for f in fields[1::2]) or "'" in layout:
        return None
    return "^" + "".join(f"[0-9]{{{len(f)}}}" if n % 2 else re.escape(f) for n, f in enumerate(fields)) + r"\z"


def _parse_layout(text: Column, layout: str) -> Column:
    """Parse by a datetime pattern, read as UTC so that no hour is skipped in any session time zone."""
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(f"{layout} xxx"))
    form = _layout_form(layout)
    return wall_clock(F.unix_micros(F.when(text.rlike(form), instant) if form else instant))


def wall_clock(micros: Column) -> Column:
    """The zone-less timestamp that lies ``micros`` microseconds after the start of 1970."""
    return F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH).cast("timestamp_ntz"))


def event_date(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(ts)


def event_hour(ts: Column) -> Column:
    """Hour of day 0-23 of a zone-less timestamp."""
    return F.hour(ts).cast("int")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds between two zone-less timestamps, whatever the session time zone."""
    seconds = (end - start).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end``, not truncated."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_MINUTE))


def hour_start(ts: Column) -> Column:
    """A zone-less timestamp cut to its hour."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def seconds_text(ts: Column) -> Column:
    """A zone-less timestamp as ``yyyy-MM-dd HH:mm:ss``, its fraction cut off."""
    return F.substring(ts.cast("string"), 1, 19)


def purchase_amount(details: Column) -> Column:
    """Amount written after ``Amount:$`` as a double, 0.0 when absent or null."""
    raw = F.regexp_extract(details, AMOUNT_PATTERN, 1)
    return F.coalesce(F.when(raw != "", raw).try_cast("double"), F.lit(0.0))


def revenue_sums(details: Column, counted: Column) -> list[Column]:
    """Aggregates of the amounts in the rows that are ``counted``: ``revenue`` and ``long_revenue``.

    ``revenue`` is an exact decimal sum.  Amounts of more than 20 digits before
    the point don't fit a decimal and are summed as doubles in ``long_revenue``.
    """
    raw = F.regexp_extract(details, AMOUNT_PATTERN, 1)
    written = F.when(counted & (raw != ""), raw)
    exact = written.try_cast(AMOUNT_TYPE)
    return [
        F.coalesce(F.sum(exact), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum(F.when(exact.isNull(), written.try_cast("double"))), F.lit(0.0)).alias("long_revenue"),
    ]


def total_revenue(revenue: Column, long_revenue: Column) -> Column:
    """Both parts of a revenue as one double."""
    return revenue.cast("double") + long_revenue


def integer_after(details: Column, marker: str) -> Column:
    """The ASCII integer right after the first ``marker``, white space skipped; null if absent or over 18 digits."""
    rest = F.substr(details, F.instr(details, marker) + F.lit(len(marker)))
    digits = F.regexp_extract(rest, r"(?U)^\s*([0-9]+)", 1)
    return F.when((F.instr(details, marker) > 0) & F.length(digits).between(1, 18), digits).try_cast("long")


def cents_text(number: Column) -> Column:
    """Decimal text such as ``0012.3456`` rounded half up to two decimals, ``12.35``, however many digits it has."""
    whole, fraction = F.regexp_extract(number, "^([0-9]*)", 1), F.regexp_extract(number, r"\.([0-9]*)", 1)
    digits = F.concat(whole, F.rpad(F.substring(fraction, 1, 2), 2, "0"))
    # Adding one changes the last digit that isn't 9 and makes the nines after it zeros.
    before, nines = F.regexp_extract(digits, "^(.*?)9*$", 1), F.regexp_extract(digits, "(9*)$", 1)
    last = F.when(before == "", "1").otherwise(F.translate(F.right(before, F.lit(1)), "012345678", "123456789"))
    kept = F.substr(before, F.lit(1), F.greatest(F.length(before) - 1, F.lit(0)))
    rounded = F.when(F.substring(fraction, 3, 1) >= "5", F.concat(kept, last, F.repeat(F.lit("0"), F.length(nines)))).otherwise(digits)
    units = F.regexp_replace(F.substr(rounded, F.lit(1), F.length(rounded) - 2), "^0+(?=[0-9])", "")
    return F.concat(F.when(units == "", "0").otherwise(units), F.lit("."), F.right(rounded, F.lit(2)))


def format_event_details(
    event_type: Column, level: Column, score: Column, amount: Column, action: Column
) -> Column:
    """Build the payload text an event of each type carries.

    LevelComplete -> ``Level:<level>,Score:<score>``; InAppPurchase ->
    ``Amount:$<amount with two decimals>``; SocialInteraction ->
    ``Action:<action>``; any other type ``''``.  Null when a needed value is
    null.  ``amount`` is a decimal or the text of one, not negative and of any
    length, and is rounded once, half up.
    """
    money = cents_text(amount.cast("string"))
    return (
        F.when(
            event_type == "LevelComplete",
            F.concat(F.lit("Level:"), level.cast("string"), F.lit(",Score:"), score.cast("string")),
        )
        .when(event_type == "InAppPurchase", F.concat(F.lit("Amount:$"), money))
        .when(event_type == "SocialInteraction", F.concat(F.lit("Action:"), action))
        .otherwise(F.lit(""))
    )


def timestamp_from_offset(base: Column, seconds: Column) -> Column:
    """``base`` plus ``seconds`` as ``yyyy-MM-dd HH:mm:ss`` text."""
    return seconds_text(F.timestamp_add("SECOND", seconds, base))


def row_digest(columns: Sequence[str]) -> Column:
    """A 256-bit digest of the values in ``columns``: as long for a text of many KB as for a short one."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
