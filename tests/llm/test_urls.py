"""Tests for URL classification: matching rules take precedence, and boosted trees generalise from labelled URLs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedtide.llm.boosting import BoostingParams
from feedtide.llm.queries import URL_RULES, url_verdicts
from feedtide.llm.tables import read_table
from feedtide.llm.urls import Rule, classify_urls, label_by_host, lexical_features
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    get_physical_plan,
    with_internal_columns,
)
from tests.tables import make_df

FAST_BOOSTING = BoostingParams(max_trees=4)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://com/de/\n://y": ("com", "/de/\n://y", "com/de/", "block"),
        f"http://a.com/fr/{'x' * 200_000}": (
            "a.com",
            f"/fr/{'x' * 200_000}",
            "com/fr/",
            "allow",
        ),
        "https://example.org?to=/es/": ("example.org", "", None),
        "https://example.org:80/es/": ("example.org:80", "/es/", None),
        "http://É.telecom/de/": ("É.telecom", "/de/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = make_df(
        spark, [(url, 1, 2) for url in cases] * 2, "url string, verdict int, host int"
    )
    classified_rows = classify_urls(
        with_internal_columns(pages_df), URL_RULES, boosting=FAST_BOOSTING
    ).collect()
    assert len(classified_rows) == 2 * len(cases)
    for row in classified_rows:
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(cases[row.url])
        ] == cases[row.url]
        assert row.verdict in ("allow", "block") and 0 < row.block_score < 1
        assert [row[name] for name in INTERNAL_COLUMN_NAMES] == INTERNAL_COLUMN_NAMES


def test_lexical_features(spark):
    features = lexical_features(
        F.lit("h://ab-ab/1/2.html?utm_id=3&b"), F.lit("ab-ab."), F.lit("/1/2.html")
    )
    row = spark.range(1).withColumns(features).first()
    assert (row.length, row.path_depth, row.parameters, row.tracking_parameters) == (
        29,
        2,
        2,
        1,
    )
    assert (row.digit_ratio, row.host_entropy) == pytest.approx((3 / 29, 1.918296))


def test_boosted_trees_learn_feature_interaction(spark):
    grid_df = spark.range(400).select(
        (F.col("id") % 20).alias("x"), F.floor(F.col("id") / 20).alias("y")
    )
    grid_df = grid_df.withColumn("label", (F.col("x") > 4) != (F.col("y") > 12))
    model = FAST_BOOSTING.fit(grid_df, ["x", "y"], "label")
    assert grid_df.filter((model.probability() > 0.5) != F.col("label")).isEmpty()


def test_held_out_accuracy_on_unseen_hosts(spark):
    # Synthetic URLs: blocked ones have a randomly generated host, or a cheap TLD with many query parameters.
    rng = random.Random(1)

    def make_labelled_url() -> tuple[str, str]:
        name = "".join(rng.choices(["news", "wiki", "shop", "lab", "art"], k=3))
        kind = rng.randrange(5)
        if kind == 0:
            return f"http://{rng.getrandbits(60):x}.com/a", "block"
        query = "?a=x&b=y&c=z" * (kind in (1, 2))
        return f"https://{name}.{'top' if kind in (1, 3) else 'com'}/a{query}", (
            "block" if kind == 1 else "allow"
        )

    rows = [make_labelled_url() for _ in range(1000)]
    held_out_df = make_df(spark, rows[800:], "url string, truth string")
    result_df = classify_urls(
        held_out_df,
        [],
        make_df(spark, rows[:800], "url string, verdict string"),
        FAST_BOOSTING,
    )
    assert result_df.filter("verdict = truth").count() >= 195


def test_label_by_host_uses_whole_words_and_host_level_rules(spark):
    # Synthetic hosts.
    cases = {
        "http://Big-CASINO7.org/": "block",
        "http://www.banned.test/a": "block",
        "http://essex.alphabet.test/casino": "allow",
        "http://news.com/de/": "allow",
    }
    pages_df = make_df(
        spark, [(url,) for url in (*cases, "casino", None)], "url string"
    )
    rules = [*URL_RULES, Rule("block", "banned.test", "/")]
    assert dict(label_by_host(pages_df, rules).collect()) == cases


def test_blocks_unseen_spam_hosts_and_allows_benign_hosts_on_sample_data(
    spark, large_sample_dir
):
    pages_df = read_table(spark, large_sample_dir, "pages").select("url")
    is_held_out = F.col("url").rlike("adult|pills")
    result_df = classify_urls(
        pages_df, [], label_by_host(pages_df.filter(~is_held_out))
    )
    labels_by_url = dict(label_by_host(pages_df).collect())
    rows = result_df.select("url", "verdict", is_held_out.alias("held_out")).collect()
    assert {row.verdict for row in rows if row.held_out} == {"block"}
    benign_verdicts = [row.verdict for row in rows if labels_by_url[row.url] == "allow"]
    assert benign_verdicts.count("block") <= len(benign_verdicts) / 100


def test_defaults_to_allow_without_training_data(spark):
    assert classify_urls(make_df(spark, [], "url string"), URL_RULES).collect() == []
    empty_labels_df = make_df(spark, [], "url string, verdict string")
    result_df = classify_urls(
        make_df(spark, [("http://a.net/",)], "url string"), URL_RULES, empty_labels_df
    )
    assert collect_sorted_rows(result_df, "block_score", "verdict") == [(0.5, "allow")]


def test_report_uses_no_python_udfs(spark, sample_dir):
    report_df = url_verdicts(spark, sample_dir)
    assert {verdict for (verdict,) in collect_sorted_rows(report_df, "verdict")} == {
        "allow",
        "block",
    }
    assert "Python" not in get_physical_plan(report_df)
