"""Checks rows against a stored table's types and text limits before writing.

For trips a violation raises inside the tasks (``raise_error``), so the write
job aborts before committing and the target keeps its previous contents; no
separate counting pass over the data is needed. Weather readings come from an
outside provider, so those with over-long text are set aside instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast import schemas


def _limit_guard(name: str, limit: int) -> Column:
    value = F.col(name)
    too_long = F.char_length(value) > limit
    return F.when(
        too_long,
        F.raise_error(
            F.concat(
                F.lit(f"{name} longer than {limit} characters: "),
                F.substring(value, 1, limit + 20),
            )
        ),
    ).otherwise(value)


def conform_to(df: DataFrame, schema: T.StructType, limits: dict[str, int], ingested_at: Column | None = None) -> DataFrame:
    """Cast every column to ``schema``, fail on text over ``limits`` (code
    points), and default a NULL ``ingested_at`` to the load time."""
    load_time = ingested_at if ingested_at is not None else F.current_timestamp()
    cols = []
    for field in schema.fields:
        col = _limit_guard(field.name, limits[field.name]) if field.name in limits else F.col(field.name)
        if field.name == "ingested_at":
            col = F.coalesce(col, load_time)
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_fact_trips(fact: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    return conform_to(fact, schemas.FACT_TRIPS, schemas.FACT_TEXT_LIMITS, ingested_at)


def _breached_columns() -> Column:
    """Names of the reading's text columns over their limit."""
    limits = schemas.WEATHER_TEXT_LIMITS.items()
    return F.array_compact(F.array(*[F.when(F.char_length(name) > limit, name) for name, limit in limits]))


def conform_weather_rows(readings: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """The readings whose text fits the dimension, cast to its types."""
    fitting = readings.where(F.size(_breached_columns()) == 0)
    return conform_to(fitting, schemas.WEATHER_READING, {}, ingested_at)


def overlong_weather_rows(readings: DataFrame) -> DataFrame:
    """The readings that do not fit, unshortened, with the ``breached`` columns."""
    return readings.withColumn("breached", _breached_columns()).where(F.size("breached") > 0)
