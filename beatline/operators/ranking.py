"""Rankings over already-aggregated rows: per-group top N, both ends of a list.

These run on aggregates (one row per group and key), never on raw reports,
so a hot group adds rows to one window partition only in proportion to its
number of distinct keys, not its number of reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.parsing import parse_int


def rank_within(df: DataFrame, partition: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of each partition 1, 2, 3, ... in `order` (no shared ranks)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))


def top_n_per_group(
    df: DataFrame, partition: list[str], order: list[Column], n: int, name: str = "rank"
) -> DataFrame:
    """The first `n` rows of each partition in `order`; ties add no rows.

    Catalyst plans the filter on `row_number` as a per-partition group limit
    before the window's shuffle, so only `n` rows per group travel.
    """
    return rank_within(df, partition, order, name).filter(F.col(name) <= n)


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first `k` rows of the whole table in `order`, numbered from 1.

    The sort and limit are planned as a single take-ordered step: each task
    keeps its own k best rows and only those reach the final merge.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_and_bottom(
    df: DataFrame, measure: str, k: int, tie: str, tier: str = "tier", position: str = "position"
) -> DataFrame:
    """The `k` highest and `k` lowest rows by `measure` (NULLs excluded).

    Output adds `tier` ('highest' or 'lowest') and `position` (1 = most
    extreme).  Ties are broken by `tie` ascending.  A row can appear in both
    tiers when fewer than 2k rows qualify.
    """
    rows = df.filter(F.col(measure).isNotNull())
    high = top_k(rows, [F.col(measure).desc(), F.col(tie).asc()], k, position).withColumn(tier, F.lit("highest"))
    low = top_k(rows, [F.col(measure).asc(), F.col(tie).asc()], k, position).withColumn(tier, F.lit("lowest"))
    return high.unionByName(low)


def order_by_number(df: DataFrame, col: str, ascending: bool = False) -> DataFrame:
    """Sort by a text column's integer value; unreadable text sorts last."""
    v = parse_int(col)
    return df.orderBy(v.asc_nulls_last() if ascending else v.desc_nulls_last())
