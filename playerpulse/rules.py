"""Cleaning rules: column aliases, allow-lists, null tokens, time layouts.

The defaults describe the delivered client files.  A rule table with the
columns ``rule_id, rule_kind, rule_value, canonical, enabled`` can replace
them through :func:`rules_from_table`; it is small and read once per run.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row

from playerpulse.functions.columns import DEFAULT_NULL_TOKENS

REQUIRED_COLUMNS = ("event_id", "player_id", "event_timestamp", "event_type")
EVENT_COLUMNS = (
    "event_id", "player_id", "event_timestamp", "event_type",
    "event_details", "device_type", "location",
)
CLEANED_COLUMNS = EVENT_COLUMNS + ("event_date", "event_hour")

# Header names that client exports use, mapped to canonical column names:
# the PascalCase export headers and the short simulator headers.
DEFAULT_ALIASES = {
    "EventID": "event_id",
    "PlayerID": "player_id",
    "EventTimestamp": "event_timestamp",
    "EventType": "event_type",
    "EventDetails": "event_details",
    "DeviceType": "device_type",
    "Location": "location",
    "timestamp": "event_timestamp",
    "type": "event_type",
    "details": "event_details",
    "device": "device_type",
    "country": "location",
}

# Event types and devices the cleaning job keeps, matched exactly.
DEFAULT_EVENT_TYPES = ("Login", "Logout", "LevelComplete", "InAppPurchase", "SocialInteraction")
DEFAULT_DEVICES = ("Android", "iOS", "PC")

# Values given to optional columns that a file does not carry at all.
DEFAULT_FILLS = {"event_details": "", "device_type": "Unknown"}


@dataclass(frozen=True)
class CleaningRules:
    """Everything that parameterizes the cleaning job."""

    aliases: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_ALIASES))
    event_types: tuple[str, ...] = DEFAULT_EVENT_TYPES
    devices: tuple[str, ...] = DEFAULT_DEVICES
    null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS
    timestamp_formats: tuple[str, ...] = ()
    dedup_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.event_types:
            raise ValueError("the event type allow-list is empty")
        if not self.devices:
            raise ValueError("the device allow-list is empty")


# Layouts the default parsing rule already covers; listing them adds nothing.
_BUILT_IN_LAYOUTS = {"yyyy-MM-dd HH:mm:ss"}


def rules_from_table(rule_table: DataFrame) -> CleaningRules:
    """Build :class:`CleaningRules` from the enabled rows of a rule table.

    The table is a small, fixed-size configuration table, so its enabled rows
    are read to the driver once per run.
    """
    return rules_from_rows(rule_table.where("enabled").collect())


def rules_from_rows(rows: Iterable[Row]) -> CleaningRules:
    """:class:`CleaningRules` from rows of a rule table, in the order of their numbers."""
    by_kind: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: r["rule_id"]):
        by_kind.setdefault(r["rule_kind"], []).append(r)

    def values(kind: str) -> tuple[str, ...]:
        return tuple(r["rule_value"] for r in by_kind.get(kind, []))

    aliases = {
        r["rule_value"]: r["canonical"]
        for r in by_kind.get("column_alias", [])
        if r["canonical"] is not None
    }
    layouts = tuple(v for v in values("timestamp_format") if v not in _BUILT_IN_LAYOUTS)
    return CleaningRules(
        aliases=aliases,
        event_types=values("event_type"),
        devices=values("device_type"),
        null_tokens=values("null_token"),
        timestamp_formats=layouts,
        dedup_by=values("id_dedup"),
    )
