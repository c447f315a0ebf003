"""Incremental jobs over incident export files as they arrive.

Each job reads a folder of export files as a Structured Streaming source,
removes identical rows with streaming de-duplication (a digest of the whole row
is the state key, so a repeat arriving years later is still recognised), and keeps
its progress in a checkpoint folder on shared storage.  Sinks are written so
that a replayed micro-batch changes nothing:

* foreachBatch sinks overwrite the folder of their own batch id, so a batch
  re-run after a failure replaces its earlier partial output;
* the file sink commits files through its own metadata log.

Runs use the available-now trigger: everything present is processed in
bounded micro-batches and the query stops; the next run resumes from the
checkpoint.  The same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.parsing import coordinate, is_closed, parse_int, parse_stamp
from beatline.operators.storage import file_listing, has_success_marker, list_names, source_work_dir
from beatline.sources.incidents import INCIDENT_COLUMNS, INCIDENT_SCHEMA, RELEASES, is_header_row

# Files of a backlog taken in one micro-batch.
FILES_PER_BATCH = 1000

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def incident_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Export files arriving under `source`, as a stream of text rows.

    `source` is a folder of files, or a path pattern where the table may be one
    file as well as a folder of part files.
    """
    reader = spark.readStream.schema(INCIDENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).select(*INCIDENT_COLUMNS)


def _distinct_stream(rows: DataFrame) -> DataFrame:
    """Streaming de-duplication on the whole row.  The state keeps a digest of
    each row, not the row itself."""
    digest = F.sha2(F.to_json(F.struct(*INCIDENT_COLUMNS)), 256)
    return rows.withColumn("_row", digest).dropDuplicates(["_row"]).drop("_row")


def use_scalable_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, snapshots
    to the checkpoint) unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_available(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def table_pattern(sf_dir: str, table: str = RELEASES["2020s"]) -> str:
    """A table inside a table folder, by default the newer release, be it a file or a
    folder of part files: only a pattern lets a stream read either."""
    return f"{sf_dir}/{table}.parque[t]"


def output_folder(spark: SparkSession, job: str, sf_dir: str, table: str = RELEASES["2020s"]) -> str:
    """Where a stream over one table keeps its outputs and progress.

    A stream never reads a file again, so a file republished under its old name
    would be missed.  Each output folder therefore lists the files it was fed;
    once one of them has changed or gone, the job starts a new folder.
    """
    root = source_work_dir(spark, job, sf_dir)
    now = file_listing(spark, [table_pattern(sf_dir, table)])
    for name in list_names(spark, root):
        fed = f"{root}/{name}/fed"
        lists = [f"{fed}/{n}" for n in list_names(spark, fed) if has_success_marker(spark, f"{fed}/{n}")]
        if lists:
            seen = spark.read.parquet(*lists)
            if seen.exceptAll(now).isEmpty():
                new = now.exceptAll(seen)
                if not new.isEmpty():
                    new.write.parquet(f"{fed}/{uuid.uuid4().hex}")
                return f"{root}/{name}"
    folder = f"{root}/{uuid.uuid4().hex}"
    now.write.parquet(f"{folder}/fed/{uuid.uuid4().hex}")
    return folder


# --- typed, de-duplicated ingest -------------------------------------------

def ingest_columns() -> list:
    """The typed projection kept by the streaming ingest."""
    return [
    F.col("dr_no"),
    parse_stamp("date_occ").alias("date_occ"),
    parse_stamp("date_rptd").alias("date_rptd"),
    F.col("area_name"),
    F.col("crm_cd"),
    F.col("status_desc"),
    parse_int("vict_age").alias("vict_age"),
    coordinate("lat").alias("lat"),
    coordinate("lon").alias("lon"),
    ]


def ingest(spark: SparkSession, source: str, base: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Process every export file present under `source` into the tables at `base`.

    base/table       typed distinct rows, one folder per micro-batch
    base/quarantine  header rows, with the batch that carried them
    base/checkpoint  stream progress and de-duplication state
    """
    use_scalable_state(spark)
    rows = _distinct_stream(incident_stream(spark, source, files_per_batch))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        header = is_header_row()
        batch.filter(~header).select(*ingest_columns()).write.mode("overwrite").parquet(
            f"{base}/table/batch_id={batch_id}"
        )
        batch.filter(header).write.mode("overwrite").parquet(f"{base}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    run_available(rows.writeStream.foreachBatch(sink), f"{base}/checkpoint")


def streaming_incident_ingest(spark: SparkSession, sf_dir: str, base: str | None = None) -> DataFrame:
    """Ingest the newer release as a stream and return the typed, de-duplicated table."""
    base = base or output_folder(spark, "streaming_incident_ingest", sf_dir)
    ingest(spark, table_pattern(sf_dir), base)
    return spark.read.parquet(f"{base}/table").drop("batch_id")


# --- running counts per division and day -----------------------------------


def daily_counts(spark: SparkSession, source: str, base: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Maintain per (area_name, occurrence day) counts as files arrive.

    The aggregate runs in update mode: each micro-batch emits only the
    groups it changed, appended under its batch id.  A late report simply
    updates its old day; nothing is dropped for lateness.
    """
    use_scalable_state(spark)
    rows = _distinct_stream(incident_stream(spark, source, files_per_batch)).filter(~is_header_row())
    days = rows.select(
        "area_name", F.to_date(parse_stamp("date_occ")).alias("day"), is_closed("status_desc").alias("_closed")
    ).filter(F.col("day").isNotNull())
    counts = days.groupBy("area_name", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_closed").alias("n_closed")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/updates/batch_id={batch_id}")

    run_available(counts.writeStream.outputMode("update").foreachBatch(sink), f"{base}/checkpoint")


def current_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """The latest count of every (area_name, day) among the appended updates."""
    updates = spark.read.parquet(f"{base}/updates")
    latest = updates.groupBy("area_name", "day").agg(
        F.max_by(F.struct("n", "n_closed"), F.col("batch_id")).alias("_v")
    )
    return latest.select("area_name", "day", F.col("_v.n").alias("n"), F.col("_v.n_closed").alias("n_closed"))


def streaming_daily_division_counts(spark: SparkSession, sf_dir: str, base: str | None = None) -> DataFrame:
    """Stream the newer release into running daily counts and return the current counts."""
    base = base or output_folder(spark, "streaming_daily_division_counts", sf_dir)
    daily_counts(spark, table_pattern(sf_dir), base)
    return current_daily_counts(spark, base)


# --- late report alerts ------------------------------------------------------


def late_alerts(
    spark: SparkSession, source: str, base: str, late_days: int = 365, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Append every distinct report filed more than `late_days` after occurrence.

    The file sink commits each batch's files in its metadata log, so alerts
    are emitted exactly once across restarts.
    """
    use_scalable_state(spark)
    rows = _distinct_stream(incident_stream(spark, source, files_per_batch)).filter(~is_header_row())
    d = rows.select(
        "dr_no",
        "area_name",
        "crm_cd",
        F.datediff(F.to_date(parse_stamp("date_rptd")), F.to_date(parse_stamp("date_occ"))).alias("delay_days"),
    ).filter(F.col("delay_days") > late_days)
    writer = d.writeStream.format("parquet").option("path", f"{base}/alerts").outputMode("append")
    run_available(writer, f"{base}/checkpoint")


def streaming_late_report_alerts(spark: SparkSession, sf_dir: str, base: str | None = None) -> DataFrame:
    """Stream the newer release and return the late-report alerts emitted so far."""
    base = base or output_folder(spark, "streaming_late_report_alerts", sf_dir)
    late_alerts(spark, table_pattern(sf_dir), base)
    return spark.read.parquet(f"{base}/alerts")
