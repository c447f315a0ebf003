"""Generic readers for exported CSV files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def snake_case(label: str) -> str:
    """Header label to a column name: `Crm Cd 1` -> `crm_cd_1`, `Part 1-2` -> `part_1_2`."""
    return re.sub(r"[^0-9a-z]+", "_", label.strip().lower()).strip("_")


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header line: every column text, empty fields NULL,
    names in snake_case.  No type inference: typing is each job's own step."""
    raw = read_quoted_csv(spark, path)
    return raw.toDF(*[snake_case(c) for c in raw.columns])


def read_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV text as exports write it: quotes inside a quoted field are doubled and
    a backslash is an ordinary character.  An empty field is NULL, quoted or not."""
    raw = spark.read.options(header=True, inferSchema=False, enforceSchema=False, escape='"').csv(path)
    return raw.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns])
