"""Structured Streaming jobs: running totals and page landing, restartable.

Each job reads its table as a file stream, keeps its progress (offsets and
aggregation state) in a checkpoint folder, and writes every micro-batch to
its own ``batch_id=N`` folder with ``overwrite``: a batch replayed after a
stop rewrites the same folder, so nothing is lost or counted twice.  Totals
are kept in the streaming state store, partitioned by key, with no watermark:
late rows (registered months after their period) still count.  The current
result is the latest value of each key over all written batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accessgap.functions.numeric import require_hour_columns, row_total
from accessgap.sources import pages as pg
from accessgap.sources import tables as tb
from accessgap.workspace import job_dir, path_exists


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory()


def _stream_of(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None):
    """A file stream over one table: its folder of part files, or a single file.

    New part files added to the table's folder are picked up by later runs.
    """
    path = tb.table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _batch_writer(updates_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/batch_id={batch_id}")

    return write


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def running_totals(
    stream: DataFrame, key: str, value, out_dir: str, *, value_name: str, value_type: str
) -> DataFrame:
    """Keep sum(value) per key up to date from ``stream``; return the current totals."""
    updates = f"{out_dir}/updates"
    totals = stream.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias("_total"))
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(updates))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    spark = stream.sparkSession
    if not _is_folder(spark, updates):
        key_type = stream.schema[key].dataType.simpleString()
        return spark.createDataFrame([], f"`{key}` {key_type}, `{value_name}` {value_type}")
    return latest_totals(spark, out_dir, key, value_name, value_type)


# Batches written since the last snapshot before a new snapshot is taken.
SNAPSHOT_EVERY = 50


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers N of the ``prefix=N`` sub-folders of ``folder``."""
    if not _is_folder(spark, folder):
        return []
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            out.append(int(name.split("=", 1)[1]))
    return out


def latest_totals(
    spark: SparkSession, out_dir: str, key: str, value_name: str, value_type: str
) -> DataFrame:
    """The value of each key from the latest batch that updated it.

    Reads the latest snapshot and only the batches written after it; when
    more than ``SNAPSHOT_EVERY`` batches have piled up since, the current
    totals become a new snapshot, so the cost of reading stays bounded.
    """
    updates, snapshots = f"{out_dir}/updates", f"{out_dir}/snapshots"
    batch_ids = _numbered(spark, updates, "batch_id")
    # A snapshot that was stopped while being written has no success mark.
    taken = [n for n in _numbered(spark, snapshots, "upto") if path_exists(spark, f"{snapshots}/upto={n}/_SUCCESS")]
    upto = max(taken) if taken else -1
    later = spark.read.parquet(updates).where(F.col("batch_id") > upto).select("_key", "_total", "batch_id")
    if upto >= 0:
        base = spark.read.parquet(f"{snapshots}/upto={upto}").select(
            "_key", "_total", F.lit(upto).cast(later.schema["batch_id"].dataType).alias("batch_id")
        )
        later = base.unionByName(later)
    current = later.groupBy("_key").agg(F.max_by("_total", "batch_id").alias("_total"))
    newest = max(batch_ids) if batch_ids else -1
    if sum(1 for b in batch_ids if b > upto) > SNAPSHOT_EVERY:
        path = f"{snapshots}/upto={newest}"
        current.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
    return current.select(F.col("_key").alias(key), F.col("_total").cast(value_type).alias(value_name))


def stream_stop_demand(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-stop demand totals kept up to date from a stream of ridership rows.

    Progress and results live in ``out_dir`` (by default the job's folder
    under the work folder); a later call with the same folder continues.
    """
    stream = _stream_of(spark, data_dir, tb.BUS_RIDERSHIP)
    cols = require_hour_columns(stream)
    rows = stream.select(F.col("STOPS_ID"), row_total(cols).alias("row_total"))
    return running_totals(
        rows,
        "STOPS_ID",
        F.col("row_total"),
        out_dir or job_dir(spark, "stream_stop_demand", data_dir),
        value_name="total_passengers",
        value_type="long",
    ).withColumnRenamed("STOPS_ID", "stop_id")


def stream_zone_population(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-zone population totals kept up to date from a stream of hourly rows."""
    stream = _stream_of(spark, data_dir, tb.LIVING_POPULATION)
    return running_totals(
        stream.select("ADSTRD_CODE_SE", "TOT_LVPOP_CO"),
        "ADSTRD_CODE_SE",
        F.col("TOT_LVPOP_CO"),
        out_dir or job_dir(spark, "stream_zone_population", data_dir),
        value_name="total_population",
        value_type="decimal(28,4)",
    ).withColumnRenamed("ADSTRD_CODE_SE", "zone_code")


def _staged_pages(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Every page read so far, parsed, with the batch it came in."""
    folders = T.StructType().add("batch_id", "long").add("folder", "string").add("month", "string")
    return spark.read.schema(T.StructType(schema.fields + folders.fields)).parquet(f"{out}/pages")


def _page_lander(out: str):
    """Land a batch of pages: parse them once, then land the periods they belong to anew.

    The parsed pages are kept by service and month, so that a late page makes Spark
    read the pages of its own month only.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = pg.page_metadata(batch, with_rows=True).where("known")
        (
            parsed.withColumn("folder", F.col("service"))
            .withColumn("month", F.concat(F.lit("m"), F.substring("_pkey", 1, 6)))
            .write.mode("overwrite")
            .partitionBy("folder", "month")
            .parquet(f"{out}/pages/batch_id={batch_id}")
        )
        staged = _staged_pages(spark, out, parsed.schema)
        # One row per service and period, as many as the calendar has.
        group = ["folder", "month", "service", "_pkey"]
        touched = staged.where(F.col("batch_id") == batch_id).select(*group).distinct()
        pages = staged.join(F.broadcast(touched), group, "left_semi")
        meta = pages.drop("rows").persist()
        accepted, _, _ = pg.page_choice(meta)
        records = pg.explode_rows(pg.keep_accepted(pages, meta, accepted))
        records.write.mode("overwrite").parquet(f"{out}/landed/batch_id={batch_id}")
        meta.unpersist()

    return land


def stream_land_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land crawl pages as they arrive, for all five services, restartable.

    Every micro-batch lands the services and periods anew that it has pages of, from
    all their pages so far, and leaves the others alone.  Pages may thus arrive in any
    order, and late retries and repeats still resolve to the latest successful fetch.
    A batch replayed after a stop rewrites its own folders.  The result has each period
    from the last batch that touched it.  Once all pages are read, a start that is
    still missing fails the job; the next run goes on from there.
    """
    out = out_dir or job_dir(spark, "stream_land_pages", data_dir)
    stream = _stream_of(spark, data_dir, tb.API_PAGES)
    query = (
        stream.writeStream.foreachBatch(_page_lander(out))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    no_pages = spark.createDataFrame([], stream.schema)
    if not _is_folder(spark, f"{out}/landed"):
        return pg.land_records(no_pages, check=False)
    staged = _staged_pages(spark, out, pg.page_metadata(no_pages, with_rows=True).schema)
    pg.check_missing(pg.page_choice(staged.drop("rows"))[2])
    group = [F.col("service").alias("_service"), F.col("_pkey")]
    newest = staged.groupBy(*group).agg(F.max("batch_id").alias("_newest"))
    landed = spark.read.parquet(f"{out}/landed")
    is_newest = (
        (F.col("service") == F.col("_service"))
        & (F.coalesce("period", F.lit("")) == F.col("_pkey"))
        & (F.col("batch_id") == F.col("_newest"))
    )
    return landed.join(F.broadcast(newest), is_newest, "left_semi").drop("batch_id")
