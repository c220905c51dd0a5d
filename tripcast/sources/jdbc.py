"""Exporting one period of the trip fact to a relational warehouse table.

The export is idempotent: the period's rows are first written to a staging
table by Spark's JDBC writer (one connection per partition, in parallel),
then one transaction on the driver deletes the period from the target and
copies the staged rows in. A retried or repeated export therefore leaves
exactly one copy of the period, and readers never see it half replaced.
Text longer than a column's limit fails the export before anything is
written (see ``conform_fact_trips``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.operators.conform import conform_fact_trips


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def export_trip_period(
    fact: DataFrame,
    period: str,
    url: str,
    table: str,
    properties: dict[str, str],
    staging_table: str | None = None,
) -> None:
    """Replace ``period``'s rows of the warehouse fact ``table`` with the
    period's rows of ``fact``."""
    spark = fact.sparkSession
    staging = staging_table or f"{table}_staging"
    rows = conform_fact_trips(fact.where(F.col("source_period") == period))
    rows.write.mode("overwrite").jdbc(url, staging, properties=properties)
    columns = ", ".join(schemas.FACT_COLUMNS)
    conn = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        delete = conn.prepareStatement(f"DELETE FROM {table} WHERE source_period = ?")
        delete.setString(1, period)
        delete.executeUpdate()
        conn.createStatement().executeUpdate(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_trip_period(spark: SparkSession, period: str, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """The warehouse table's rows of one period, read back through JDBC with
    the period predicate pushed to the database."""
    df = spark.read.jdbc(url, table, properties=properties)
    return df.where(F.col("source_period") == period).select(*schemas.FACT_COLUMNS)
