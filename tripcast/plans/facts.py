"""Loading the trip fact table: one period, the whole history, and landing
missing monthly files first.

The fact table is Parquet partitioned by ``source_period``, the month of the
file a row came from (not its pickup date: a file holds late rows of other
months, and replacing by pickup month would erase a neighbour's rows).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators.trips import clean_trips
from tripcast.sources import sinks
from tripcast.sources.landing import month_manifest, pending_months

PARTITION = "source_period"
#: Parts of the fact table whose sums are compared after a reload.
AUDIT_PARTS = 1 << 14

log = logging.getLogger(__name__)

SUCCESS = "success"
SKIPPED = "skipped"
FAILED = "failed"


class LoadError(RuntimeError):
    """A scheduled load that must end as failed."""


def load_trip_period(raw_frames: list[DataFrame], period: str, fact_path: str) -> DataFrame:
    """Clean one source period of the raw trips and replace that period in
    the fact table, even with nothing when none of its trips is valid. Other
    periods are untouched and a rerun gives the same rows. A period without
    raw rows fails the run."""
    from tripcast import schemas

    rows = [df.where(F.col("source_period") == period) for df in raw_frames]
    spark = rows[0].sparkSession
    if all(df.isEmpty() for df in rows):
        raise LoadError(f"no raw trips for period {period}")
    sinks.replace_partition(clean_trips(*rows), fact_path, schemas.FACT_TRIPS, PARTITION, period)
    return read_fact(spark, fact_path).where(F.col(PARTITION) == period)


def backfill_trips(raw_frames: list[DataFrame], fact_path: str) -> DataFrame:
    """Clean every period of every raw format and replace those periods in
    the fact table (each format is conformed before the union). A period that
    was read but has no valid trip is emptied."""
    from tripcast import schemas

    spark = raw_frames[0].sparkSession
    cleaned = clean_trips(*raw_frames)
    sinks.replace_partitions(cleaned, fact_path, PARTITION)
    read = reduce(DataFrame.union, [df.select(PARTITION) for df in raw_frames]).distinct()
    # One row per month whose trips are all invalid: a small driver-side list.
    for row in read.join(cleaned.select(PARTITION).distinct(), PARTITION, "left_anti").collect():
        period = row[PARTITION]
        sinks.replace_partition(cleaned.where(F.col(PARTITION) == period), fact_path, schemas.FACT_TRIPS, PARTITION, period)
    return read_fact(spark, fact_path)


def load_missing_periods(raw_frames: list[DataFrame], start: str, end: str, fact_path: str, force: bool = False) -> DataFrame:
    """Load the periods from ``start`` to ``end`` that the fact table does not
    hold yet, or all of them with ``force``, and return the whole table."""
    from tripcast import schemas

    spark = raw_frames[0].sparkSession
    wanted = [df.where(F.col(PARTITION).between(start, end)) for df in raw_frames]
    if not force:
        # One short text a month.
        held = [row[0] for row in sinks.read_or_empty(spark, fact_path, schemas.FACT_TRIPS).select(PARTITION).distinct().collect()]
        wanted = [df.where(~F.col(PARTITION).isin(held)) for df in wanted]
    if not all(df.isEmpty() for df in wanted):
        backfill_trips(wanted, fact_path)
    return sinks.read_or_empty(spark, fact_path, schemas.FACT_TRIPS).select(*schemas.FACT_COLUMNS)


def _changed_rows(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Each row that ``before`` and ``after`` hold in different numbers, with its copies in both.

    Rows are dealt into parts by a hash, and every part is summed up in both
    tables. Only rows of parts whose sums differ are then moved and compared
    whole, so a table without changes stays where it is.
    """
    # Hashes skip nulls, so the places of the nulls are hashed too.
    hashed = [F.xxhash64(F.lit(salt), *columns, *[F.isnull(c) for c in columns]) for salt in (0, 1)]
    both = before.select(*columns, F.lit(-1).alias("sign")).union(after.select(*columns, F.lit(1).alias("sign")))
    both = both.withColumn("part", F.pmod(hashed[0], F.lit(AUDIT_PARTS)))
    # Halves of a hash, so that sums over billions of rows fit 64 bits.
    halves = both.select("part", "sign", F.shiftright(hashed[0], 32).alias("a"), hashed[1].alias("h")).select(
        "part", "sign", "a", F.shiftright("h", 32).alias("b"), F.col("h").bitwiseAND(F.lit(0xFFFFFFFF)).alias("c")
    )
    sums = halves.groupBy("part").agg(F.sum("sign").alias("n"), *[F.sum(F.col(h) * F.col("sign")).alias(h) for h in "abc"])
    differing = both.join(F.broadcast(sums.where("n <> 0 OR a <> 0 OR b <> 0 OR c <> 0").select("part")), "part", "left_semi")
    copies = differing.repartition(*columns).groupBy(*columns).agg(
        F.count_if(F.col("sign") < 0).alias("copies_before"), F.count_if(F.col("sign") > 0).alias("copies_after")
    )
    return copies.where("copies_before <> copies_after")


def audit_reload(raw_frames: list[DataFrame], fact_path: str, audit_path: str) -> DataFrame:
    """Load every period of the raw trips again and compare the stored rows
    before and after, repeats counted and load times left aside.

    The earlier rows and the ``changes`` (each differing row with its copies
    before and after) are kept under ``audit_path``. Returns one row for each
    period: rows before and after, removed and added.
    """
    from tripcast import schemas

    spark = raw_frames[0].sparkSession
    sinks.write_unsorted(spark)
    read_fact(spark, fact_path).write.partitionBy(PARTITION).parquet(f"{audit_path}/before")
    before, after = read_fact(spark, f"{audit_path}/before"), backfill_trips(raw_frames, fact_path)
    compared = [c for c in schemas.FACT_COLUMNS if c != "ingested_at"]
    changes = _changed_rows(before, after, compared)
    changes.write.parquet(f"{audit_path}/changes")
    moved = F.col("copies_after") - F.col("copies_before")
    changed = spark.read.schema(changes.schema).parquet(f"{audit_path}/changes").groupBy(PARTITION).agg(
        F.sum(F.greatest(-moved, F.lit(0))).alias("rows_removed"), F.sum(F.greatest(moved, F.lit(0))).alias("rows_added")
    )
    periods = reduce(DataFrame.union, [df.select(PARTITION) for df in raw_frames]).distinct()
    counts = [df.groupBy(PARTITION).agg(F.count("*").alias(name)) for df, name in ((before, "rows_before"), (after, "rows_after"))]
    report = reduce(lambda report, part: report.join(part, PARTITION, "left"), [*counts, changed], periods)
    return report.select(PARTITION, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_after", "rows_removed", "rows_added")])


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    from tripcast import schemas

    return spark.read.schema(schemas.FACT_TRIPS).parquet(fact_path).select(*schemas.FACT_COLUMNS)


@dataclass
class IngestResult:
    status: DataFrame
    success: int
    skipped: int
    failed: int


def ingest_trip_files(
    spark: SparkSession,
    raw_frames: list[DataFrame],
    landed: DataFrame,
    start: str,
    end: str,
    landing_root: str,
    force: bool = False,
    fail_on_error: bool = True,
) -> IngestResult:
    """Land the pending monthly trip files of ``start``..``end``.

    A month is skipped if its file is in the bucket's listing ``landed`` or was
    landed under ``landing_root`` by an earlier run. Every other month is
    landed from the source when the source holds it (all its raw rows,
    duplicates kept, at its object path under ``landing_root``). A month that
    the source lacks or that cannot be written fails, and the run carries on
    with the next. The status table has one row per month; the run raises at
    the end if any month failed.
    """
    landed = landed_keys(spark, landing_root, landed)
    manifest = month_manifest(spark, start, end)
    pending = pending_months(manifest, landed, force).select("source_period").withColumn("pending", F.lit(True))
    per_layout = None
    for index, df in enumerate(raw_frames):
        counts = df.groupBy("source_period").agg(F.count(F.lit(1)).alias("n")).withColumn("layout", F.lit(index))
        per_layout = counts if per_layout is None else per_layout.unionByName(counts)
    available = per_layout.groupBy("source_period").agg(
        F.sum("n").alias("rows_available"),
        F.collect_list(F.when(F.col("n") > 0, F.col("layout"))).alias("layouts"),
    )
    plan = (
        manifest.join(pending, "source_period", "left")
        .join(available, "source_period", "left")
        .select(
            "source_period",
            "object_path",
            F.when(F.col("pending").isNull(), SKIPPED)
            .when(F.col("rows_available") > 0, SUCCESS)
            .otherwise(FAILED)
            .alias("status"),
            F.coalesce("rows_available", F.lit(0)).cast("bigint").alias("rows_available"),
            "layouts",
        )
    )
    # The plan has one row per month of the range: a small driver-side list.
    months = plan.collect()
    outcome = {}
    for month in months:
        outcome[month["source_period"]] = month["status"]
        if month["status"] != SUCCESS:
            continue
        target = f"{landing_root.rstrip('/')}/{month['object_path']}"
        # Layouts of one month go into one write, so that its completion
        # marker stands for all of them.
        parts = [raw_frames[n].where(F.col(PARTITION) == month["source_period"]) for n in sorted(month["layouts"])]
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        try:
            rows.write.mode("overwrite").parquet(target)
        except (PySparkException, Py4JError) as error:
            log.error("trip file of %s could not be landed: %s", month["source_period"], error)
            outcome[month["source_period"]] = FAILED
    status = spark.createDataFrame(
        [
            (
                m["source_period"],
                m["object_path"],
                outcome[m["source_period"]],
                m["rows_available"] if outcome[m["source_period"]] == SUCCESS else 0,
            )
            for m in months
        ],
        "source_period string, object_path string, status string, rows_landed bigint",
    )
    counts = {s: sum(o == s for o in outcome.values()) for s in (SUCCESS, SKIPPED, FAILED)}
    result = IngestResult(status, counts[SUCCESS], counts[SKIPPED], counts[FAILED])
    if fail_on_error and result.failed:
        raise LoadError(
            f"trip file ingest: success {result.success}, skipped {result.skipped}, failed {result.failed}"
        )
    return result


def landed_keys(spark: SparkSession, landing_root: str, listing: DataFrame) -> DataFrame:
    """The bucket listing plus the trip files this library has landed under
    ``landing_root`` (read from the landed files themselves)."""
    from pyspark.sql import types as T

    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(landing_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    keys = []
    if fs.exists(root):
        base = fs.makeQualified(root).toString().rstrip("/") + "/"
        pattern = jvm.org.apache.hadoop.fs.Path(landing_root.rstrip("/") + "/*/*/*/*.parquet")
        for landed in fs.globStatus(pattern) or []:
            # A landed month is complete once Spark's commit marker is there.
            if fs.exists(jvm.org.apache.hadoop.fs.Path(landed.getPath(), "_SUCCESS")):
                keys.append((landed.getPath().toString()[len(base):],))
    own = spark.createDataFrame(keys, T.StructType([T.StructField("object_key", T.StringType())]))
    return listing.select("object_key").unionByName(own)


def refresh_trip_month(
    spark: SparkSession,
    raw_frames: list[DataFrame],
    listing: DataFrame,
    period: str,
    landing_root: str,
    fact_path: str,
) -> DataFrame:
    """Monthly entry point: land the month's file if missing (stopping when
    the source does not have it), then load it into the fact table."""
    ingest_trip_files(spark, raw_frames, listing, period, period, landing_root)
    return load_trip_period(raw_frames, period, fact_path)
