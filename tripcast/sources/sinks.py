"""Writers for the fact table, the weather dimension and the marts.

Loads are idempotent: a period or day is replaced (dynamic partition
overwrite) rather than appended, so rerunning a load leaves the table as it
was. Spark's file commit protocol publishes a job's files only when every
task has succeeded, so a lost executor or a failed check leaves the previous
contents in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
#: Partitions that one task writes side by side: months of twenty years.
OPEN_FILES = 240


def write_unsorted(spark: SparkSession) -> None:
    """Let tasks keep a file open for each partition that they write.

    Otherwise Spark sorts all rows of a task by partition first, which takes
    memory for every row of a large file. A task with more partitions than
    ``OPEN_FILES`` still sorts the rest. This stays on for the session, since a
    stream reads it at each batch; a number that the session has is kept.
    """
    if int(spark.conf.get(OPEN_FILES_CONF, "0")) <= 0:
        spark.conf.set(OPEN_FILES_CONF, OPEN_FILES)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df``; other partitions are untouched."""
    write_unsorted(df.sparkSession)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, schema, partition_col: str, value: str) -> None:
    """Replace exactly one partition (``partition_col`` = ``value``) of the
    table at ``path`` with ``df``, even when ``df`` has no rows.

    Spark's static partition overwrite does this through a temporary
    external catalog table over ``path``; dropping that table afterwards
    leaves the data in place. Dynamic overwrite cannot: it only replaces the
    partitions the written rows fall in.
    """
    spark = df.sparkSession
    name = f"tripcast_load_{uuid.uuid4().hex[:12]}"
    view = f"{name}_rows"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    others = [f.name for f in schema.fields if f.name != partition_col]
    quoted = value.replace("'", "''")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({partition_col}) LOCATION '{path}'")
    try:
        df.select(*others).createOrReplaceTempView(view)
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_col} = '{quoted}') SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def append_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    write_unsorted(df.sparkSession)
    df.write.mode("append").partitionBy(partition_col).parquet(path)


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def overwrite(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, replacing what is there; for paths the caller
    made for this run (a fresh version folder, a run's result)."""
    df.write.mode("overwrite").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored table, or an empty frame of ``schema`` when it does not exist yet."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm.org.apache.hadoop.fs.Path(hadoop_path, "_SUCCESS")) or (
        fs.exists(hadoop_path) and fs.listStatus(hadoop_path)
    ):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def publish_table(spark: SparkSession, name: str, df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version under ``root`` and point the catalog table
    ``name`` at it in one metadata step, so readers of ``name`` see the old
    rows or the new rows, never a mix. Returns the version's path."""
    location = f"{root.rstrip('/')}/{name.replace('.', '/')}/v-{uuid.uuid4().hex}"
    overwrite(df, location)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet")
    return location
