"""Allow or block web addresses, by rules first and by a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path, learned from a small table of labelled addresses.  Rules and classifier are
plain column expressions and Spark ML stages, so a table of addresses of any size
is judged in one pass without a shuffle.
"""

from __future__ import annotations

import csv
import string
from pathlib import Path

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Made-up addresses on reserved domains; blocked are gambling, adult, pharmacy,
# tracking, link farms and fraud.  Both classes have the same endings and languages,
# so the names decide.
LABELLED_URLS = Path(__file__).with_name("labelled_urls.csv")

# Verdict and rule (host, then path), as an editor of the list would write them.
DEFAULT_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

GRAM_LENGTHS = (3, 4, 5)
BUCKETS = 1 << 15
# Strength of the ridge penalty; few labels and many n-grams need one.
RIDGE = 0.003


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without `://` or for null.

    The host runs from the first `://` to the next `/`, `?` or `#`; the path goes
    on from there to the next `?` or `#`.  Port and user name stay in the host.
    """
    start = F.instr(url, "://")
    rest = F.coalesce(F.when(start > 0, F.substr(url, start + 3)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """struct(verdict, rule) of the longest rule that fits, else null.

    A rule `host/path` fits its host and all subdomains where the path starts with
    the rule's.  Of equally long ones, the one with the longer host wins.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1].index("/"))):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def with_grams(urls: DataFrame) -> DataFrame:
    """Add `grams`, the character n-grams of host and path; those of one never equal those of the other."""
    of_host = F.transform(F.split(F.concat(F.lit("<"), "host", F.lit(">")), ""), lambda c: F.concat(F.lit("host "), c))
    found = urls.withColumn("characters", F.concat(of_host, F.split(F.concat("path", F.lit(">")), "")))
    for n in GRAM_LENGTHS:
        found = NGram(n=n, inputCol="characters", outputCol=f"runs_of_{n}").transform(found)
    return found.withColumn("grams", F.concat(*[f"runs_of_{n}" for n in GRAM_LENGTHS]))


def labelled_urls(spark: SparkSession, file: Path = LABELLED_URLS) -> DataFrame:
    """The labelled addresses that come with the library: url, blocked (0 or 1)."""
    with open(file, newline="") as lines:
        rows = [(r["url"], float(r["blocked"])) for r in csv.DictReader(lines)]
    return spark.createDataFrame(rows, "url string, blocked double").coalesce(1)


def train(labelled: DataFrame) -> PipelineModel:
    """Learn from rows of url and blocked (0 or 1); rows without either are left out."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.filter("url is not null and blocked is not null").select(
        host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("blocked")
    )
    stages = [
        HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(
            labelCol="blocked", regParam=RIDGE, standardization=False, maxIter=25, rawPredictionCol="raw", probabilityCol="chances"
        ),
    ]
    return Pipeline(stages=stages).fit(with_grams(rows))


def judge_urls(
    pages: DataFrame,
    model: PipelineModel,
    rules: tuple[tuple[str, str], ...] = DEFAULT_RULES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per input row: id, host, path, rule, verdict, block_score.

    `rule` is the longest fitting rule or null.  The verdict is the rule's, else
    `block` where the classifier gives a chance of at least one half.  A null url, or
    one without `://`, has an empty host and path, fits no rule and is allowed.
    Repeated rows are judged alike, urls of any length are read whole, and an
    empty table gives an empty result.  Other columns of `pages` are not read.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    scored = model.transform(with_grams(parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))))
    known = (F.col("host") != "") | (F.col("path") != "")
    score = F.when(known, vector_to_array("chances")[1]).otherwise(0.0)
    return scored.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "found.rule",
        F.coalesce("found.verdict", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
        score.alias("block_score"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), train(labelled_urls(spark)))
