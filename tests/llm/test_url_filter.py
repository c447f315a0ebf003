"""Address rules, address parts and the classifier behind them."""

from __future__ import annotations

import pytest

from beatline.llm.url_filter import judge_urls, labelled_urls, page_verdicts, train


@pytest.fixture(scope="module")
def model(spark):
    return train(labelled_urls(spark))


def judged(spark, model, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    return [tuple(r)[1:5] for r in judge_urls(pages, model).orderBy("page_id").collect()]


def test_longest_rule_wins(spark, model):
    urls = {
        "http://A.Example.NET/en/5?x=1": ("a.example.net", "/en/5", "example.net/en/", "allow"),
        "https://example.net/EN/5": ("example.net", "/EN/5", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://www.example.com/de/#top": ("www.example.com", "/de/", "example.com/de/", "block"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
    }
    assert judged(spark, model, list(urls)) == list(urls.values())


def test_parts_of_odd_addresses(spark, model):
    long_path = "/en/" + "bread-" * 20000
    urls = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "library.example.com/books": ("", "", None, "allow"),
        "http://library.net?q=a/b": ("library.net", "", None, "allow"),  # no path, so no rule fits
        "http://ÀB.net/\nen/?": ("Àb.net", "/\nen/", "net/", "block"),
        "x://a://b/c": ("a:", "//b/c", None, "allow"),
        f"http://library.example.com{long_path}": ("library.example.com", long_path, None, "allow"),
    }
    assert judged(spark, model, list(urls)) == list(urls.values())


def test_classifier_on_unseen_names(spark, model):
    # Made-up hosts that the labelled table does not hold.
    bad = ["casino-palace", "super-bets", "adult-clips", "discount-pills", "ads-beacon", "spam-network", "free-jackpot"]
    good = ["village-school", "thermometer", "hillside-farm", "national-theatre", "notebook", "weatherman", "townlibrary"]
    got = judged(spark, model, [f"https://{name}.example.com/en/77" for name in bad + good])
    right = sum(v[3] == want for v, want in zip(got, ["block"] * len(bad) + ["allow"] * len(good)))
    assert right >= 12


def test_repeats_clashing_columns_and_no_rows(spark, model):
    row = (1, "http://a.net/", "host", "x", 1)
    pages = spark.createDataFrame([row, row], "page_id int, url string, id string, grams string, features int")
    got = judge_urls(pages, model)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict", "block_score"]
    assert [r.verdict for r in got.collect()] == ["block", "block"]
    assert judge_urls(pages.limit(0), model).collect() == []


def test_every_page_has_a_verdict(spark, sf001):
    got = page_verdicts(spark, sf001).collect()
    assert len(got) == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert {r.verdict for r in got} == {"allow", "block"}
