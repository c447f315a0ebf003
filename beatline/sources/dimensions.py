"""The small reference tables: ZIP incomes, police stations, descent labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.functions.parsing import parse_currency, parse_number


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def zip_incomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ZIP income list with the money text read as a number.

    Columns: zip_code, community, income (NULL when unreadable), readable.
    Repeated ZIPs stay as separate rows.
    """
    z = read_table(spark, sf_dir, "zip_income")
    income = parse_currency("estimated_median_income")
    return z.select(
        "zip_code",
        "community",
        income.alias("income"),
        income.isNotNull().alias("readable"),
    )


def station_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Police stations as division name plus numeric longitude and latitude."""
    s = read_table(spark, sf_dir, "police_stations")
    return s.select(
        "fid",
        "division",
        parse_number("x").alias("lon"),
        parse_number("y").alias("lat"),
    )


def descent_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Victim descent code to label."""
    return read_table(spark, sf_dir, "descent_codes").select("vict_descent", "vict_descent_full")


def label_descent(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `vict_descent_full`; codes without a label get NULL.

    The label table is a short code list: Spark's size estimate lets the
    planner broadcast it, and adaptive execution re-checks the real size.
    """
    return df.join(labels, "vict_descent", "left")
