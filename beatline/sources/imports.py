"""Import raw exports (CSV files, GeoJSON collections) into a folder of tables.

Every job reads `<folder>/<name>.parquet`; these steps make such a folder from
what data portals publish, so that the jobs run on fresh downloads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.sources.blocks import read_feature_collection
from beatline.sources.files import read_csv_table
from beatline.sources.incidents import RELEASES, read_release, read_release_csv

# Small tables that are published as CSV with one column per field.
CSV_TABLES = ["zip_income", "police_stations", "descent_codes"]


def import_csv_exports(spark: SparkSession, exports: str, out_dir: str) -> DataFrame:
    """Import both incident releases and the small tables from `<exports>/<name>`.

    Every value stays text and no row is dropped or merged.  Returns the
    imported incidents with their release.
    """
    for name in RELEASES.values():
        read_release_csv(spark, f"{exports}/{name}").write.parquet(f"{out_dir}/{name}.parquet")
    for name in CSV_TABLES:
        read_csv_table(spark, f"{exports}/{name}").write.parquet(f"{out_dir}/{name}.parquet")
    releases = [read_release(spark, out_dir, tag).select(F.lit(tag).alias("release"), "*") for tag in RELEASES]
    return reduce(DataFrame.unionByName, releases)


def import_blocks(spark: SparkSession, exports: str, out_dir: str) -> DataFrame:
    """Import the census blocks from GeoJSON FeatureCollections under `exports`.

    Returns the imported table: objectid, properties, geometry text.
    """
    read_feature_collection(spark, exports).write.parquet(f"{out_dir}/census_blocks.parquet")
    return spark.read.parquet(f"{out_dir}/census_blocks.parquet")
