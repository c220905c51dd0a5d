"""Column expressions that flatten weather snapshots into readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcast.functions.time import parse_iso_instant, parse_utc_text

# Condition names (lower case) and the category each belongs to; every other
# condition, and a missing one, falls in FALLBACK_CATEGORY.
CATEGORY_BY_CONDITION = {
    "clear": "Clear",
    "rain": "Rainy",
    "drizzle": "Rainy",
    "thunderstorm": "Stormy",
    "snow": "Stormy",
}
FALLBACK_CATEGORY = "Other"

# The one-hour variant matches the capitalised names exactly and calls every
# other condition Clear.
STRICT_FALLBACK_CATEGORY = "Clear"


def event_time(snapshot_cols: dict[str, Column]) -> Column:
    """When a reading happened: the collector's ``_ingested_at`` (ISO-8601),
    else an older collector's ``ingested_at`` (UTC text), else the provider's
    observation time ``dt`` (epoch seconds). Collection time outranks
    observation time."""
    return F.coalesce(
        parse_iso_instant(snapshot_cols["_ingested_at"]),
        parse_utc_text(snapshot_cols["ingested_at"]),
        F.timestamp_seconds(snapshot_cols["dt"]),
    )


def collection_time(snapshot_cols: dict[str, Column]) -> Column:
    """The collector's stamp alone: ``_ingested_at``, else ``ingested_at``."""
    return F.coalesce(
        parse_iso_instant(snapshot_cols["_ingested_at"]),
        parse_utc_text(snapshot_cols["ingested_at"]),
    )


def primary_condition(conditions: Column, field: str) -> Column:
    """A field of the first condition; NULL when the array is empty or NULL."""
    return F.get(conditions, 0).getField(field)


def weather_category(main: Column, case_sensitive: bool = False, fallback: str = FALLBACK_CATEGORY) -> Column:
    """Category of a condition name, untrimmed.

    The default matches any case and falls back to ``Other`` (the scheduled
    transform). ``case_sensitive=True`` matches the capitalised names only,
    as the one-hour transform and the historical generator did; the former
    falls back to ``Clear``, the latter to ``Other``.
    """
    key = main if case_sensitive else F.lower(main)
    expr = None
    for condition, category in CATEGORY_BY_CONDITION.items():
        name = condition.capitalize() if case_sensitive else condition
        expr = (F.when if expr is None else expr.when)(key == name, category)
    return expr.otherwise(fallback)


def weather_category_strict(main: Column) -> Column:
    """The one-hour transform's rule: exact spelling, ``Clear`` otherwise."""
    return weather_category(main, case_sensitive=True, fallback=STRICT_FALLBACK_CATEGORY)


def truncate_to_int(value: Column) -> Column:
    """Drop the fraction toward zero; NULL for NaN or out-of-range values."""
    return value.try_cast("int")


def as_float32(value: Column) -> Column:
    """Round a double to the nearest 32-bit float and widen it again."""
    return value.cast("float").cast("double")
