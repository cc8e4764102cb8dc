"""Streaming capacity trends and streaming stays.

Both logs are read as append-only file streams.  State lives in Spark's state
store under a checkpoint folder below ``spark.checkpoint.dir``, so a restarted
query resumes from its last committed batch without losing or repeating rows.
A batch that is run again writes the same result once more, which is harmless.

* Capacity: rows are projected to their silver form and de-duplicated across
  batches on a digest of the whole silver row (copies may arrive in different
  batches); the distinct rows are counted per month.  The aggregate has one row
  per month and is written whole after each batch, with its running total.
* Stays: each event becomes its (animal, day) summary; the state store keeps
  one merged summary per animal-day.  The result is kept in buckets of animals.
  After a batch, only the buckets of the animals it names are paired again and
  written.  A late row only changes its own day's summary, and pairing from the
  summaries revises exactly the stays that the row breaks or creates.
  Summaries merge by max and min, so exact repeats need no de-duplication.

``start_*`` functions return the running query, ``read_*`` functions the result
so far.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staybook.functions.dates import month_start
from staybook.functions.nulls import null_tokens_to_null
from staybook.operators import cleaning, pairing
from staybook.session import checkpoint_root, reliable_checkpoint, warehouse_root
from staybook.sources.tables import complete_versions, latest_version, new_version, remove_old_versions

# Buckets of animals in the result of the stay stream.  The number belongs to the
# stored result; more of them make a bucket cheaper to write again.
STAY_BUCKETS = 64
# Results of earlier batches that stay readable.
KEPT_RESULTS = 3


def _stream(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return null_tokens_to_null(reader.parquet(path))


def _place(spark: SparkSession, name: str, *sources: str) -> tuple[str, str]:
    """Checkpoint folder and result table folder of one stream over given
    sources.  The checkpoint is named after both the sources and the result
    folder: its state is only valid together with that result table."""
    out = f"{warehouse_root(spark)}/streams/{name}-{_tag(*sources)}"
    return f"{checkpoint_root(spark)}/{name}-{_tag(out, *sources)}", out


def _tag(*parts: str) -> str:
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:12]


def _start(rows: DataFrame, mode: str, sink, place: tuple[str, str], every: str | None) -> StreamingQuery:
    """Runs ``sink`` after each batch: as often as ``every`` says, or until all present files are read."""
    checkpoint, out = place
    if latest_version(rows.sparkSession, out) is None and _has_files(rows.sparkSession, f"{checkpoint}/commits"):
        raise RuntimeError(f"The result in {out} is lost; remove {checkpoint} to build it again")
    writer = rows.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def _has_files(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(path) and len(store.listStatus(path)) > 0


def capacity_from_monthly(monthly: DataFrame) -> DataFrame:
    """Capacity rows from per-month silver counts (month, _null_side, intakes, outcomes)."""
    w = W.orderBy(F.col("month").asc_nulls_last())
    return monthly.select(
        "month",
        F.col("intakes").cast("long").alias("intakes"),
        F.col("outcomes").cast("long").alias("outcomes"),
        (F.col("intakes") - F.col("outcomes")).cast("long").alias("net_flow"),
    ).withColumn("cumulative_net_change", F.sum("net_flow").over(w).cast("long"))


def start_capacity_stream(
    spark: SparkSession, intakes_path: str, outcomes_path: str, max_files: int | None = None, every: str | None = "10 seconds"
) -> StreamingQuery:
    """Keep monthly capacity figures current while both logs arrive as streams."""
    place = _place(spark, "capacity", intakes_path, outcomes_path)
    si = cleaning.project_intakes(_stream(spark, intakes_path, max_files))
    so = cleaning.project_outcomes(_stream(spark, outcomes_path, max_files))

    def row(log: DataFrame, side: str, day: str) -> DataFrame:
        digest = F.unhex(F.sha2(F.to_json(F.struct(*log.columns)), 256))
        return log.select(F.lit(side).alias("side"), month_start(F.col(day)).alias("month"), digest.alias("row_key"))

    monthly = (
        row(si, "i", "intake_date").unionByName(row(so, "o", "outcome_date"))
        .dropDuplicates(["side", "row_key"])
        .groupBy("month", F.when(F.col("month").isNull(), F.col("side")).alias("_null_side"))
        .agg(F.count_if(F.col("side") == "i").alias("intakes"), F.count_if(F.col("side") == "o").alias("outcomes"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        capacity_from_monthly(batch).write.parquet(new_version(place[1]))
        remove_old_versions(spark, place[1], KEPT_RESULTS)

    return _start(monthly, "complete", sink, place, every)


def read_capacity(spark: SparkSession, intakes_path: str, outcomes_path: str) -> DataFrame:
    """The capacity figures after the last finished batch, in month order."""
    path = latest_version(spark, _place(spark, "capacity", intakes_path, outcomes_path)[1])
    if path is None:
        return capacity_from_monthly(spark.createDataFrame([], "month date, intakes long, outcomes long"))
    return spark.read.parquet(path).orderBy(F.col("month").asc_nulls_last())


def capacity_stream(spark: SparkSession, intakes_path: str, outcomes_path: str, max_files: int | None = None) -> DataFrame:
    """Process everything that has arrived in both logs and return the capacity figures."""
    start_capacity_stream(spark, intakes_path, outcomes_path, max_files, every=None).awaitTermination()
    return read_capacity(spark, intakes_path, outcomes_path)


def start_stay_stream(
    spark: SparkSession, intakes_path: str, outcomes_path: str, max_files: int | None = None, every: str | None = "10 seconds"
) -> StreamingQuery:
    """Maintain completed stays while both logs arrive as streams, revising the
    pairs that late rows change."""
    place = _place(spark, "stays", intakes_path, outcomes_path)
    si = cleaning.project_intakes(_stream(spark, intakes_path, max_files))
    so = cleaning.project_outcomes(_stream(spark, outcomes_path, max_files))
    days = pairing.day_summaries(si, so)
    bucket = F.pmod(F.xxhash64("animal_id"), F.lit(STAY_BUCKETS)).cast("int")

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = reliable_checkpoint(batch.withColumn("bucket", bucket))
        stored = complete_versions(spark, place[1], "bucket")
        named = [f"bucket={r[0]}" for r in changed.select("bucket").distinct().collect()]
        paths = [stored[name][0] for name in named if name in stored]
        rows = changed
        if paths:
            before = spark.read.parquet(*paths).select(*days.columns).withColumn("bucket", bucket)
            rows = before.join(changed, ["animal_id", "day"], "left_anti").unionByName(changed)
        pairing.with_next(rows).write.partitionBy("bucket").parquet(new_version(place[1]))
        remove_old_versions(spark, place[1], KEPT_RESULTS, "bucket")

    return _start(days, "update", sink, place, every)


def read_stays(spark: SparkSession, intakes_path: str, outcomes_path: str) -> DataFrame:
    """The completed stays after the last finished batch."""
    parts = complete_versions(spark, _place(spark, "stays", intakes_path, outcomes_path)[1], "bucket")
    if not parts:
        logs = (null_tokens_to_null(spark.read.parquet(path)).limit(0) for path in (intakes_path, outcomes_path))
        return pairing.animal_stays(cleaning.project_intakes(next(logs)), cleaning.project_outcomes(next(logs)))
    return pairing.stays_of_linked_days(spark.read.parquet(*[paths[0] for paths in parts.values()]))


def stay_stream(spark: SparkSession, intakes_path: str, outcomes_path: str, max_files: int | None = None) -> DataFrame:
    """Process everything that has arrived in both logs and return the completed stays."""
    start_stay_stream(spark, intakes_path, outcomes_path, max_files, every=None).awaitTermination()
    return read_stays(spark, intakes_path, outcomes_path)


def _log_glob(source_dir: str, name: str) -> str:
    # A file stream needs a folder or a glob; "name[s]" style brackets make a
    # glob that matches exactly the one table file.
    return f"{source_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def capacity_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming capacity trends over the intake and outcome tables."""
    return capacity_stream(spark, _log_glob(source_dir, "intakes"), _log_glob(source_dir, "outcomes"))


def stay_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming stays over the intake and outcome tables."""
    return stay_stream(spark, _log_glob(source_dir, "intakes"), _log_glob(source_dir, "outcomes"))
