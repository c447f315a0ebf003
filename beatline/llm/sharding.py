"""Size-balanced shards by sampled splitters, in DataFrame functions only.

Records are ordered by a key made of their text's hash and their id's hash, so
equal texts lie side by side while a group of any size can still be cut.  A
size-weighted sample of the keys gives quantile boundaries; each record falls
into the range between two of them.  The exact sizes of the ranges then show
where the shards end, and a range that reaches past the end of its shard is
subdivided at that byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.llm.text import documents, id_hash
from beatline.operators.storage import cut_lineage

SHARDS = 24
# Key samples drawn per range; the largest range is then about a quarter over the mean.
SAMPLES_PER_RANGE = 64
# Records that one range should hold, so that its sort fits in a task.
RANGE_ROWS = 2_000_000


def record_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One small row per record: id, size, text_crc32 and the ordering key."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    high = F.shiftleft(F.shiftright(F.xxhash64(text), 24), 24)
    low = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 40)
    return docs.select(
        F.col(id_col),
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        high.bitwiseOR(low).alias("key"),
    )


def sampled_splitters(keys: DataFrame, total: int, rows: int, ranges: int) -> list[int]:
    """Boundaries that cut the records into ranges of about equal weight.

    A record weighs its share of the bytes plus its share of the rows, so a
    mass of tiny records fills several ranges too.  A key is drawn with a chance
    in proportion to that weight, decided by its own hash.  About
    `ranges * SAMPLES_PER_RANGE` keys reach the driver, whatever the number of
    records.
    """
    weight = (F.col("size") / max(total, 1) + 1 / max(rows, 1)) / 2
    drawn = keys.filter(id_hash(F.col("key")) < weight * (ranges * SAMPLES_PER_RANGE)).select("key").collect()
    drawn = sorted(r.key for r in drawn)
    return sorted({drawn[len(drawn) * i // ranges] for i in range(1, ranges)}) if drawn else []


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at most `key`, found in two short steps."""
    step = max(1, int(len(splitters) ** 0.5))
    groups = [splitters[i : i + step] for i in range(0, len(splitters), step)]
    if not groups:
        return F.lit(0)
    whole = F.size(F.filter(F.array(*[F.lit(g[-1]) for g in groups]), lambda s: s <= key))
    inner = F.array(*[F.array(*map(F.lit, g)) for g in groups])
    rest = F.coalesce(F.size(F.filter(F.get(inner, whole), lambda s: s <= key)), F.lit(0))
    return whole * step + F.greatest(rest, F.lit(0))


def shard_by_size(
    docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deal all records into `shards` shards of equal bytes.

    Output: id, size (UTF-8 bytes of the text plus 8), text_crc32, shard, slot
    (the record's place in its shard, from 0 without gaps).  A record belongs to
    the shard in which its first byte lies, so shard sizes differ by less than
    two records.  Null texts count as empty; repeated rows are separate records;
    an empty table gives no rows.
    """
    keys = cut_lineage(record_keys(docs, id_col, text_col))
    seen = keys.agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("rows")).first()
    total = seen.total or 1
    ranges = max(8 * shards, seen.rows // RANGE_ROWS)
    placed = keys.withColumn("_range", range_of(F.col("key"), sampled_splitters(keys, total, seen.rows, ranges)))

    # One row per range: the bytes and records before it.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("_range")
        .agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
        .select(
            "_range",
            F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        )
    )
    upto = Window.partitionBy("_range").orderBy("key", id_col, "text_crc32")
    positioned = placed.withColumns(
        {
            "_bytes_in": F.sum("size").over(upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size"),
            "_row_in": F.row_number().over(upto) - 1,
        }
    ).join(starts, "_range")
    dealt = cut_lineage(
        positioned.select(
            id_col,
            "size",
            "text_crc32",
            F.expr(f"int((_bytes_before + _bytes_in) * {shards} div {total})").alias("shard"),
            (F.col("_rows_before") + F.col("_row_in")).alias("_row"),
        )
    )
    firsts = dealt.groupBy("shard").agg(F.min("_row").alias("_first"))
    return dealt.join(firsts, "shard").select(
        id_col, "size", "text_crc32", "shard", (F.col("_row") - F.col("_first")).alias("slot")
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of equal bytes."""
    return shard_by_size(documents(spark, sf_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
