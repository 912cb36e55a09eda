"""Structured Streaming over the telemetry export.

All jobs share one pattern: the export is read as a file stream under its
declared schema and canonicalized, and ``foreachBatch`` adds each batch's new readings to
a ``ReadingStore``, however late they or their copies come. What a job reports is then worked
out again for the parts of the store that the batch touched, and replaces what was written for them.

* A batch that is handled again after a stop finds what it stored before, so
  nothing is lost or doubled, and results don't depend on how rows are batched.
* Work grows with the parts that a batch touches, not with the whole history.
* Progress lives in the checkpoint folder, which must be on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators.series import reconcile_billing, zero_streaks
from meterlens.sources.readers import readings_from_raw
from meterlens.sources.schema import READING_COLUMNS, TELEMETRY_SCHEMA
from meterlens.sources.writers import write_parquet
from meterlens.streaming.store import SHARDS, ReadingStore, meter_shard, overwrite_parts, part_of, path_exists


def telemetry_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The telemetry export read as a stream, canonicalized (NaN as NULL)."""
    reader = spark.readStream.schema(TELEMETRY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _folder_and_filter(spark, source)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return readings_from_raw(reader.parquet(folder)).select(*READING_COLUMNS)


def _folder_and_filter(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file source streams a folder; a single file becomes its folder plus a name filter."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return path.getParent().toString(), path.getName()
    return source, None


def _run(query_builder, checkpoint: str, available_now: bool):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="30 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


def ingest_distinct(spark: SparkSession, source: str, table_path: str, checkpoint: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None, shards: int = SHARDS):
    """Append each distinct reading of the stream exactly once to ``table_path``."""
    store = ReadingStore(spark, table_path, shards)

    def handle(batch: DataFrame, _: int) -> None:
        store.add(batch)

    stream = telemetry_stream(spark, source, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(handle), checkpoint, available_now)


def read_distinct(spark: SparkSession, table_path: str) -> DataFrame:
    return ReadingStore(spark, table_path).read()


def daily_totals(spark: SparkSession, source: str, out_dir: str, checkpoint: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None, shards: int = SHARDS):
    """Per meter and calendar day: distinct readings and total consumption, one row each in ``out_dir``/totals."""
    store = ReadingStore(spark, f"{out_dir}/readings", shards)

    def handle(batch: DataFrame, _: int) -> None:
        days = store.read(store.add(batch)).groupBy("num_serie_contador", F.to_date("datetime").alias("day"))
        totals = days.agg(F.count(F.lit(1)).alias("n_readings"), F.sum("consumption").alias("total"))
        overwrite_parts(totals.withColumn("part", part_of(shards, "day")), f"{out_dir}/totals")

    stream = telemetry_stream(spark, source, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(handle), checkpoint, available_now)


def current_daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    if not path_exists(spark, f"{out_dir}/totals"):
        return spark.createDataFrame([], "num_serie_contador string, day date, n_readings long, total double")
    return spark.read.parquet(f"{out_dir}/totals").drop("part")


def billing_reconciliation(spark: SparkSession, source: str, billing: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None, shards: int = SHARDS):
    """Billed volume of each meter and billing period against what telemetry has metered so far.

    ``out_dir``/comparisons holds one row for each meter and period of ``billing`` with both bounds, from the start on.
    A batch revises the periods that share a month and a meter shard with its readings. If the billed
    periods have changed since the last start, all comparisons are made anew before the stream goes on.
    """
    store = ReadingStore(spark, f"{out_dir}/readings", shards)
    known, comparisons = f"{out_dir}/periods", f"{out_dir}/comparisons"

    def compare(periods: DataFrame, readings: DataFrame) -> DataFrame:
        found = reconcile_billing(periods.withColumnRenamed("billed", "consumption"), readings)
        return found.withColumn("part", part_of(shards, "data_inici"))

    billed = (billing.filter(F.col("data_inici").isNotNull() & F.col("data_fi").isNotNull())
              .groupBy("num_serie_contador", "data_inici", "data_fi").agg(F.max("consumption").alias("billed"))
              .withColumn("part", part_of(shards, "data_inici")))
    before = spark.read.parquet(known).select(billed.columns) if path_exists(spark, f"{known}/_SUCCESS") else None
    if before is None or not billed.exceptAll(before).isEmpty() or not before.exceptAll(billed).isEmpty():
        write_parquet(compare(billed, store.read()), comparisons, ["part"])
        write_parquet(billed, known, ["part"])
    periods = spark.read.parquet(known)
    months = F.sequence(F.trunc("data_inici", "month"), F.trunc("data_fi", "month"), F.expr("INTERVAL 1 MONTH"))
    # Bounded by the number of shards and months: which parts of the readings the periods of a part need.
    needs = periods.filter("data_inici < data_fi").select("part", F.explode(months).alias("month"), meter_shard(shards).alias("shard")).select(
        "part", F.concat("shard", F.lit("-"), F.date_format("month", "yyyy-MM")).alias("needed")).distinct().collect()

    def handle(batch: DataFrame, _: int) -> None:
        touched = set(store.add(batch))
        revised = {n.part for n in needs if n.needed in touched}
        if revised:
            readings = store.read(sorted({n.needed for n in needs if n.part in revised}))
            overwrite_parts(compare(periods.filter(F.col("part").isin(sorted(revised))).drop("part"), readings), comparisons)

    stream = telemetry_stream(spark, source, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(handle), checkpoint, available_now)


def current_reconciliation(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/comparisons").drop("part")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def zero_streak_alerts(spark: SparkSession, source: str, out_dir: str, checkpoint: str, min_length: int = 72, available_now: bool = True,
                       max_files_per_trigger: int | None = None, shards: int = SHARDS):
    """Zero-consumption runs of at least ``min_length`` readings, revised as late rows arrive.

    A run may go back any number of months, so each batch works out the runs of
    the meters in it from their whole history, and writes them with the
    list of these meters under its ``batch_id``. A meter's current alerts are the
    runs of the latest batch that held it.
    """
    store = ReadingStore(spark, f"{out_dir}/readings", shards)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts, touched = store.add(batch), batch.select("num_serie_contador").distinct()
        history = store.read_shards(parts).join(touched, "num_serie_contador", "left_semi").select(*READING_COLUMNS)
        _write_batch(zero_streaks(history, min_length), f"{out_dir}/runs", batch_id)
        _write_batch(touched, f"{out_dir}/touched", batch_id)

    stream = telemetry_stream(spark, source, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(handle), checkpoint, available_now)


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    touched = spark.read.parquet(f"{out_dir}/touched")
    latest = touched.groupBy("num_serie_contador").agg(F.max("batch_id").alias("batch_id"))
    columns = "num_serie_contador string, run_start timestamp_ntz, run_end timestamp_ntz, n_readings bigint"
    runs = spark.read.schema(f"{columns}, batch_id long").parquet(f"{out_dir}/runs")
    return runs.join(latest, ["num_serie_contador", "batch_id"]).select("num_serie_contador", "run_start", "run_end", "n_readings")
