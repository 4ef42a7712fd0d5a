"""Streaming jobs over the page-load log read as it arrives (stored in received_at order)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latchart.functions.rounding import r4
from latchart.operators.cleaning import clean_log
from latchart.operators.registry import MATCH_KEYS, anti_join_new_keys
from latchart.operators.subgroups import hour_bucket, number_rows
from latchart.schema import KEYS, LOG_COLUMNS, PAGE_LOAD_COLUMNS, PAGE_LOAD_SCHEMA, TIME_MEASURES
from latchart.session import materialize
from latchart.sinks.files import merge_into_store, partitions_from


def log_stream(spark: SparkSession, source_path: str, files_per_batch: int = 1) -> DataFrame:
    """The page-load log as a stream of Parquet files landing in `source_path`."""
    return (spark.readStream.schema(PAGE_LOAD_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_path))


def _start(writer, available_now: bool, interval: str) -> StreamingQuery:
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=interval).start()


def archive_stream(stream: DataFrame, out_path: str, checkpoint: str,
                   available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Land complete log rows in `out_path`, partitioned by access date, late rows included.

    The file sink records each committed batch in its own log, so a restart
    never writes a batch twice and readers see only committed files.
    """
    rows = clean_log(stream).select(*PAGE_LOAD_COLUMNS).withColumn(
        "log_date", F.to_date("access_time"))
    writer = (rows.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).partitionBy("log_date")
              .outputMode("append"))
    return _start(writer, available_now, interval)


KEYS_SCHEMA = ", ".join(f"{key} string" for key in KEYS)
HOURLY_SCHEMA = f"window_start timestamp_ntz, {KEYS_SCHEMA}, rows long, sum_loading double, max_loading double"


def _hour_closes(allowance_hours: int) -> Column:
    return F.col("window_start") + F.expr(f"INTERVAL {allowance_hours + 1} HOURS")


def _hour_sink(store_path: str, allowance_hours: int):
    """foreachBatch function that adds a batch to the open hours and emits those that its arrival times close.

    Open hours alternate between two folders: a batch reads what the one before
    left and overwrites the other, so that a replayed batch finds its input unchanged.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = F.coalesce(F.col("received_at") <= _hour_closes(allowance_hours), F.lit(False))
        loading = F.when(counted, F.col("loading_time"))
        # Late rows count for nothing but tell the time, so that the batch is read once.
        rows = batch.select("window_start", *KEYS, counted.cast("long").alias("rows"), loading.alias("sum_loading"), loading.alias("max_loading"), "received_at")
        if batch_id:
            held = spark.read.schema(HOURLY_SCHEMA).parquet(f"{store_path}/open/slot={(batch_id - 1) % 2}")
            rows = rows.unionByName(held, allowMissingColumns=True)
        totals = rows.groupBy("window_start", *KEYS).agg(
            F.sum("rows").alias("rows"), F.sum("sum_loading").alias("sum_loading"), F.max("max_loading").alias("max_loading"), F.max("received_at").alias("latest")).persist()
        now = totals.agg(F.max("latest")).first()[0]
        figures = totals.where("rows > 0").drop("latest")
        # Rows received at this very moment may still follow in the next batch.
        closed = F.coalesce(_hour_closes(allowance_hours) < F.lit(now).cast("timestamp_ntz"), F.lit(False))
        figures.where(closed).write.mode("overwrite").parquet(f"{store_path}/closed/batch={batch_id}")
        figures.where(~closed).write.mode("overwrite").parquet(f"{store_path}/open/slot={batch_id % 2}")
        totals.unpersist()
    return write


def hourly_stats_stream(stream: DataFrame, store_path: str, late_path: str, checkpoint: str,
                        allowance_hours: int = 2, available_now: bool = False,
                        interval: str = "1 minute") -> list[StreamingQuery]:
    """Hourly loading-time figures per screen, each hour emitted once, `allowance_hours` after its end.

    A complete row counts for the hour holding its access_time when it was
    received no later than the hour's end plus the allowance; later rows are
    set aside in `late_path`.  Time is told by received_at, in whose order the
    log arrives: an access dated ahead waits for its hour and closes no other.
    Only the figures of open hours are kept between batches, one row for each
    screen and hour.  `store_path` belongs to this `checkpoint` alone.
    """
    hour = F.to_timestamp_ntz(F.date_format("access_time", "yyyy-MM-dd HH:00:00"))
    rows = clean_log(stream).withColumn("window_start", hour)
    late = rows.where(F.col("received_at") > _hour_closes(allowance_hours)).select(*PAGE_LOAD_COLUMNS)
    w1 = (rows.writeStream.foreachBatch(_hour_sink(store_path, allowance_hours))
          .option("checkpointLocation", f"{checkpoint}/figures"))
    w2 = (late.writeStream.format("parquet").option("path", late_path)
          .option("checkpointLocation", f"{checkpoint}/late").outputMode("append"))
    return [_start(w1, available_now, interval), _start(w2, available_now, interval)]


def hourly_stats_table(spark: SparkSession, store_path: str, open_hours: bool = False) -> DataFrame:
    """The figures of closed hours; with `open_hours` also those of hours that still take rows, as they stand."""
    hours = spark.read.schema(HOURLY_SCHEMA).parquet(f"{store_path}/closed").drop("batch")
    if open_hours:
        # The older of the two folders repeats hours that have grown or closed since.
        key = ["window_start", *KEYS]
        latest = spark.read.schema(HOURLY_SCHEMA).parquet(f"{store_path}/open").groupBy(*key).agg(
            F.max(F.struct("rows", "sum_loading", "max_loading")).alias("latest")).select(*key, "latest.*")
        hours = hours.unionByName(latest.join(hours, key, "left_anti"))
    return hours.select("window_start", *KEYS, "rows", r4(F.col("sum_loading") / F.col("rows")).alias("mean_loading"), "max_loading")


def _registration_sink(registry: DataFrame, store_path: str):
    """foreachBatch function that upserts the new screens of a batch, each with its earliest access so far."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # One row per screen is left before the registry is looked up.
        firsts = anti_join_new_keys(batch.groupBy(*KEYS).agg(F.min("access_time").alias("first_access")), registry)
        if batch_id:
            known = registered_table(batch.sparkSession, store_path).withColumnRenamed("first_access", "_known")
            # LEAST skips the NULL of a screen seen for the first time.
            firsts = firsts.join(known, KEYS, "left").select(*KEYS, F.least("first_access", "_known").alias("first_access"))
        merge_into_store(firsts.withColumn("_part", F.lit(0)), store_path, KEYS, "_part")
    return write


def register_stream(stream: DataFrame, registry: DataFrame, store_path: str, checkpoint: str,
                    available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Append each new screen of the live log to a registry store, once per screen.

    New means no registry row equals it on chain_id, app_id and page_type; the
    registry given at the start is joined as a static table.  The store is all
    that is kept between batches: new screens are upserted by the screen key
    with the earliest access of any batch, so a late row with an earlier time
    corrects it in place and a replayed batch rewrites the same rows.
    """
    writer = (clean_log(stream).writeStream.foreachBatch(_registration_sink(registry, store_path))
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now, interval)


def registered_table(spark: SparkSession, store_path: str) -> DataFrame:
    schema = f"{KEYS_SCHEMA}, first_access timestamp_ntz"
    return spark.read.schema(schema).parquet(store_path).select(*KEYS, "first_access")


def kept_arrivals(arrivals: Column, last: Column, horizon_hours: int) -> Column:
    """Of sorted arrival times, those more than the horizon after the one kept before, which is first `last` (or NULL)."""
    horizon = F.expr(f"INTERVAL {horizon_hours} HOURS")
    init = F.struct(last.alias("last"), F.array().cast("array<timestamp_ntz>").alias("kept"))

    def step(acc, t):
        take = acc["last"].isNull() | (t > acc["last"] + horizon)
        return F.when(take, F.struct(t.alias("last"),
                                     F.array_append(acc["kept"], t).alias("kept"))).otherwise(acc)

    return F.aggregate(arrivals, init, step)["kept"]


def dedup_stream(stream: DataFrame, out_path: str, checkpoint: str, horizon_hours: int = 48,
                 available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Drop repeated deliveries of one access within `horizon_hours` of the kept one.

    Rows are the same access when all eleven log fields agree (NULL equal to
    NULL, NaN to NaN, as Spark groups them).  The log arrives in received_at
    order, so a batch only has to look at rows kept within the horizon before
    its first arrival.  They are read back from `out_path`, which is partitioned
    by day of arrival: nothing older is listed or opened, and no state grows.  Kept rows
    carry two 64-bit hashes of their access, and the look-back reads just these.
    A replayed batch ignores its own earlier rows and rewrites them.
    """
    access = [F.xxhash64(F.lit(seed), *LOG_COLUMNS).alias(f"_access{seed}") for seed in (0, 1)]
    hashes = ["_access0", "_access1"]
    layout = f"received_at timestamp_ntz, {', '.join(f'{name} long' for name in hashes)}, _day date, _batch long"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Dealt by the hashes once, rows are already in place for the grouping and for the join.
        rows = batch.select("*", *access).repartition(*hashes).groupBy(*hashes, *LOG_COLUMNS).agg(F.array_sort(F.collect_set("received_at")).alias("_arrivals"))
        # The first batch has nothing to look back at.
        first = batch.agg(F.min("received_at")).first()[0] if batch_id else None
        since = first and first - dt.timedelta(hours=horizon_hours)
        days = partitions_from(spark, out_path, "_day", since.date()) if since else []
        if days:
            kept = spark.read.schema(layout).option("basePath", out_path).parquet(*days).where(
                (F.col("_batch") != batch_id) & (F.col("received_at") >= F.lit(since).cast("timestamp_ntz")))
            rows = rows.join(kept.groupBy(*hashes).agg(F.max("received_at").alias("_last")), hashes, "left")
        else:
            rows = rows.withColumn("_last", F.lit(None).cast("timestamp_ntz"))
        found = rows.select(*LOG_COLUMNS, *hashes, F.explode(kept_arrivals(F.col("_arrivals"), F.col("_last"), horizon_hours)).alias("received_at"))
        (found.withColumns({"_day": F.to_date("received_at"), "_batch": F.lit(batch_id).cast("long")})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_day", "_batch").parquet(out_path))

    return _start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now, interval)


def deduplicated_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The kept rows of `dedup_stream`, twelve log columns."""
    return spark.read.schema(PAGE_LOAD_SCHEMA).parquet(out_path).select(*PAGE_LOAD_COLUMNS)


ARRIVAL_ORDER = ["received_at", "access_time", "loading_time"]
LIMITS_SCHEMA = "subgroup_size int, lcl double, ucl double"
#: The run that each screen fills: its number, the rows it has and their sum in two parts.
OPEN_SCHEMA = f"{KEYS_SCHEMA}, seq long, rows long, high double, low double, batch long"
LATEST_SCHEMA = f"{KEYS_SCHEMA}, received_at timestamp_ntz, access_time timestamp_ntz, loading_time double, {LIMITS_SCHEMA}, batch long"
SIGNAL_SCHEMA = f"{KEYS_SCHEMA}, seq long, last_received timestamp_ntz, x double, lcl double, ucl double, batch long"


def _judged_runs(rows: DataFrame, open_runs: DataFrame) -> DataFrame:
    """Runs that `rows`, with the limits of their screens, add to the open ones: `signal` and, for a screen's last run, `last`."""
    held = open_runs.select(*KEYS, F.col("seq").alias("_seq"), F.col("rows").alias("_rows"))
    numbered = number_rows(rows, KEYS, ARRIVAL_ORDER, bucket=hour_bucket("received_at"), series=held)
    place = F.col("rn") - 1 + F.coalesce("_rows", F.lit(0))
    # Sums of multiples of 2**-20 are exact, so that a mean does not depend on the order of addition.
    high = F.rint(F.col("loading_time") * 2**20) / 2**20
    added = numbered.select(
        *KEYS, (F.coalesce("_seq", F.lit(0)) + F.floor(place / F.col("subgroup_size"))).alias("seq"), F.lit(1).cast("long").alias("rows"),
        high.alias("high"), F.nanvl(F.col("loading_time") - high, F.lit(0.0)).alias("low"),
        F.col("received_at").alias("last_received"), "subgroup_size", "lcl", "ucl", (F.col("rn") == F.col("series_rows")).alias("last"))
    runs = added.unionByName(open_runs.drop("batch"), allowMissingColumns=True).groupBy(*KEYS, "seq").agg(
        *(F.sum(name).alias(name) for name in ("rows", "high", "low")),
        *(F.max(name).alias(name) for name in ("last_received", "subgroup_size", "lcl", "ucl", "last")))
    mean = (F.col("high") + F.col("low")) / F.col("subgroup_size")
    complete = F.coalesce(F.col("rows") >= F.col("subgroup_size"), F.lit(False))
    # A screen without new rows has its open run only.
    return runs.withColumns({"x": r4(mean), "complete": complete, "last": F.coalesce("last", F.lit(True)),
                             "signal": complete & ((mean <= F.col("lcl")) | (mean >= F.col("ucl")))})


def _monitor_sink(standards: DataFrame, out_path: str):
    """foreachBatch function that judges the runs of a batch and keeps what the next one continues.

    Open runs and the rows of the latest moment alternate between two folders,
    so that a replayed batch finds what the one before left unchanged.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, slot, before = batch.sparkSession, f"slot={batch_id % 2}", f"slot={(batch_id - 1) % 2}"
        rows, open_runs = batch.select(*KEYS, *ARRIVAL_ORDER), spark.createDataFrame([], OPEN_SCHEMA)
        if batch_id:
            rows = rows.unionByName(spark.read.schema(LATEST_SCHEMA).parquet(f"{out_path}/latest/{before}").select(*rows.columns))
            open_runs = spark.read.schema(OPEN_SCHEMA).parquet(f"{out_path}/open/{before}")
        rows = rows.join(standards.select(*MATCH_KEYS, "subgroup_size", "lcl", "ucl"), MATCH_KEYS)
        now = F.lit(rows.agg(F.max("received_at")).first()[0]).cast("timestamp_ntz")
        # Rows received at this very moment may still get company that sorts before them.
        runs = materialize(_judged_runs(rows.where(F.col("received_at") < now), open_runs).where("last or signal"))
        number = F.lit(batch_id).cast("long").alias("batch")
        runs.where("signal").select(*KEYS, "seq", "last_received", "x", "lcl", "ucl").write.mode("overwrite").parquet(f"{out_path}/closed/batch={batch_id}")
        left = [F.when(~F.col("complete"), F.col(name)).otherwise(0).alias(name) for name in ("rows", "high", "low")]
        runs.where("last").select(*KEYS, (F.col("seq") + F.col("complete").cast("long")).alias("seq"), *left, number).write.mode("overwrite").parquet(f"{out_path}/open/{slot}")
        rows.where(F.col("received_at") == now).select("*", number).write.mode("overwrite").parquet(f"{out_path}/latest/{slot}")
    return write


def subgroup_monitor_stream(stream: DataFrame, standards: DataFrame, out_path: str,
                            checkpoint: str, available_now: bool = False,
                            interval: str = "1 minute") -> StreamingQuery:
    """Out-of-control runs of each screen against its approved standard, as rows arrive.

    `standards` holds one standard per (chain_id, app_id, page_type) with
    subgroup_size, lcl and ucl.  A screen's rows are ordered by received_at,
    access_time and loading_time and cut into runs of n; an incomplete run is
    never judged.  Files arrive in received_at order, but rows received at the
    same moment may be spread over several batches.  Rows of the latest moment
    are therefore set aside for the next batch; until then `monitor_signals`
    judges them as they stand.  Between batches only these rows and one open
    run per screen are kept.  `out_path` belongs to this `checkpoint` alone.
    """
    writer = (clean_log(stream).writeStream.foreachBatch(_monitor_sink(standards, out_path))
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now, interval)


def monitor_signals(spark: SparkSession, out_path: str) -> DataFrame:
    """The out-of-control runs found by `subgroup_monitor_stream`, those that reach the latest moment included."""
    latest = spark.read.schema(LATEST_SCHEMA).parquet(f"{out_path}/latest")
    newest = F.lit(latest.agg(F.max("batch")).first()[0])
    open_runs = spark.read.schema(OPEN_SCHEMA).parquet(f"{out_path}/open").where(F.col("batch") == newest)
    columns = [*KEYS, "seq", "last_received", "x", "lcl", "ucl"]
    closed = spark.read.schema(SIGNAL_SCHEMA).parquet(f"{out_path}/closed").where(F.col("batch") <= newest)
    return closed.select(*columns).unionByName(_judged_runs(latest.where(F.col("batch") == newest), open_runs).where("signal").select(*columns))
