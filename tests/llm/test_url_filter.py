"""Tests for URL filtering. All URLs and labels are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dealtrail.llm.boosting import BoostingParams, fit_trees
from dealtrail.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from dealtrail.sources.frames import create_literal_df
from tests.comparison import get_physical_plan
from tests.llm.corpus import with_conflicting_columns

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate labelled URLs with three blocked categories, each affecting different features."""
    rng = random.Random(seed)

    def generate_example() -> tuple[str, bool]:
        domain = "".join(rng.choices(["news", "daily", "town", "book", "cook"], k=2))
        suffix = rng.choice(["com", "org", "de"])
        path = f"/story/{rng.randrange(999)}"
        category = rng.randrange(6)
        if category == 0:
            domain = "".join(rng.choices("xqz0123456789", k=9))
        elif category == 1:
            path += "?" + "&".join(f"{key}=1" for key in "abcde")
        elif category == 2:
            suffix = "top"
        return f"https://{domain}.{suffix}{path}", category < 3

    return [generate_example() for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(1, 600),
        (None, False),
        ("https://unlabelled.org/", None),
    ]
    return train_url_model(
        create_literal_df(spark, rows, LABELLED_URL_SCHEMA), BoostingParams(trees=4)
    )


def test_classifies_unseen_urls_accurately_without_python_udfs(spark, model):
    classified_df = classify_urls(
        create_literal_df(spark, generate_labelled_urls(2, 400), LABELLED_URL_SCHEMA),
        model,
    )
    assert (
        classified_df.where((col("verdict") == BLOCK) == col("blocked")).count() >= 390
    )
    assert "Python" not in get_physical_plan(classified_df)


def test_longest_matching_rule_takes_precedence(spark, model):
    rules = [
        UrlRule(ALLOW, "top", "/"),
        UrlRule(BLOCK, "shop.top", "/en/"),
        UrlRule(ALLOW, "www.shop.top", "/en/"),
        UrlRule(BLOCK, "org", "/tie"),
        UrlRule(ALLOW, "org", "/tie"),
    ]
    expected = {
        "http://SHOP.top/en/1?a#b": ("shop.top", "/en/1", "shop.top/en/", BLOCK),
        "http://a.www.shop.top/en/": (
            "a.www.shop.top",
            "/en/",
            "www.shop.top/en/",
            ALLOW,
        ),
        "http://myshop.top/en/": ("myshop.top", "/en/", "top/", ALLOW),
        "x://É.shop.top/EN/\n://y/": ("É.shop.top", "/EN/\n://y/", "top/", ALLOW),
        "https://bookcook.top?/": ("bookcook.top", "", None, BLOCK),
        "https://news.org/tie": ("news.org", "/tie", "org/tie", BLOCK),
    }
    classified_df = classify_urls(
        create_literal_df(spark, zip(expected), "url string"), model, rules
    )
    assert {row.url: row[1:5] for row in classified_df.collect()} == expected


def test_handles_edge_case_urls_and_conflicting_columns(spark, model):
    urls = [
        None,
        "",
        "no scheme",
        "://",
        "https://a.org/" + "é%20" * 50_000,
        "same",
        "same",
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, zip(urls), "url string"), "host", "suffix", "length"
    )
    rows = classify_urls(pages_df, model).collect()
    assert [row.url for row in rows] == urls
    assert [row.host for row in rows] == ["", "", "", "", "a.org", "", ""]
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 < row.block_probability < 1 for row in rows
    )
    assert {(row.suffix, row.length, row["a.b c"]) for row in rows} == {("mine",) * 3}


def test_untrained_model_allows_all_urls_and_handles_empty_input(spark):
    empty_df = create_literal_df(spark, [], LABELLED_URL_SCHEMA)
    untrained_model = train_url_model(empty_df)
    pages_df = create_literal_df(
        spark, generate_labelled_urls(3, 5), LABELLED_URL_SCHEMA
    )
    assert {
        row.verdict for row in classify_urls(pages_df, untrained_model).collect()
    } == {ALLOW}
    assert classify_urls(empty_df, untrained_model).isEmpty()


def test_decision_stump_matches_hand_computed_newton_step(spark):
    rows = [(3, 1, False)] * 8 + [(7, 1, True)] * 8
    train_df = create_literal_df(spark, rows, "size int, constant int, label boolean")
    model = fit_trees(
        train_df, ["constant", "size"], "label", BoostingParams(1, 1, learning_rate=1)
    )
    assert model.trees[0].splits == {1: ("size", 3)}
    max_probability = train_df.agg(F.max(model.probability())).first()[0]
    assert max_probability == pytest.approx(
        1 / (1 + math.exp(-(8 * 0.5) / (8 * 0.25 + 1)))
    )


def test_training_does_not_overshoot_on_imbalanced_labels(spark):
    """Only 400 of 100,000 examples have the feature set, and 75% of those are positive."""
    train_df = spark.range(100_000).selectExpr(
        "int(id < 400) AS odd", "id < 300 AS label"
    )
    model = fit_trees(train_df, ["odd"], "label", BoostingParams(trees=12, depth=1))
    probabilities = dict(
        train_df.select("odd", model.probability()).distinct().collect()
    )
    assert probabilities == pytest.approx({0: 0, 1: 0.75}, abs=0.02)
