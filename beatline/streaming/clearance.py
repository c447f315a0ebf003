"""When reports were first closed, kept up to date as status updates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.parsing import is_closed, parse_stamp
from beatline.sources.incidents import all_report_rows
from beatline.streaming.incidents import FILES_PER_BATCH, output_folder, run_available, table_pattern, use_scalable_state

UPDATES = "status_updates"
UPDATE_SCHEMA = "update_id bigint, dr_no string, area_name string, status string, status_desc string, arrived_at timestamp_ntz"


def first_closures(spark: SparkSession, source: str, base: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Keep the earliest closing update of every report among the files under `source`.

    The state holds one update per report.  Each micro-batch writes the reports whose
    first closure has changed under its own number, so a batch that runs again after
    a stop replaces what it wrote before.
    """
    use_scalable_state(spark)
    updates = spark.readStream.schema(UPDATE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    first = F.min(F.struct("arrived_at", "update_id", "area_name", "status_desc")).alias("first")
    closed = updates.filter(is_closed("status_desc")).groupBy("dr_no").agg(first)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/closures/batch_id={batch_id}")

    run_available(closed.writeStream.outputMode("update").foreachBatch(sink), f"{base}/checkpoint")


def current_closures(spark: SparkSession, base: str) -> DataFrame:
    """The first closing update of every report so far: dr_no and `first`."""
    return spark.read.parquet(f"{base}/closures").groupBy("dr_no").agg(F.min("first").alias("first"))


def streaming_case_clearance(spark: SparkSession, sf_dir: str, base: str | None = None) -> DataFrame:
    """Each report's first closing status and the whole days from filing until then.

    Updates may arrive in any order, twice, and over any number of runs.  Reports that
    the releases do not hold have no days_open.
    """
    base = base or output_folder(spark, "streaming_case_clearance", sf_dir, UPDATES)
    first_closures(spark, table_pattern(sf_dir, UPDATES), base)
    filed = all_report_rows(spark, sf_dir).groupBy("dr_no").agg(F.min(parse_stamp("date_rptd")).alias("filed"))
    closed_at = F.col("first.arrived_at")
    return current_closures(spark, base).join(filed, "dr_no", "left").select(
        "dr_no",
        "first.area_name",
        "first.status_desc",
        closed_at.alias("closed_at"),
        F.datediff(F.to_date(closed_at), F.to_date("filed")).alias("days_open"),
    )
