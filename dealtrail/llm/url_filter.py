"""URL filtering with explicit allow/block rules and a fallback classifier on URL features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    try_divide,
    when,
)

from dealtrail.llm.boosting import BoostedTrees, BoostingParams, bin_feature, fit_trees
from dealtrail.llm.rows import temp_column_name, expand_struct
from dealtrail.llm.text import null_to_empty, url_host, url_path, url_query
from dealtrail.llm.workspace import materialize_result
from dealtrail.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

_SUFFIX_FEATURES = ("suffix_block_rate", "suffix_frequency")

# Smooth each suffix's block rate by adding this many allowed URLs. Without smoothing, the rate of
# a rare suffix would leak the target labels to the trees.
_SMOOTHING_PSEUDOCOUNT = 20


@dataclass(frozen=True)
class UrlRule:
    """Rule matching URLs on a lowercase `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    trees: BoostedTrees
    suffixes: DataFrame


def train_url_model(
    labeled_df: DataFrame, params: BoostingParams = BoostingParams()
) -> UrlModel:
    """Train a classifier on `url` and the boolean label `blocked`, using every labeled row."""
    training_df = _with_url_parts(
        labeled_df.select("url", "blocked").where(isnotnull("blocked"))
    )
    url_count = count("*")
    suffix_stats_df = materialize_result(
        training_df.groupBy("suffix").agg(
            bin_feature(
                20 * count_if("blocked") / (url_count + _SMOOTHING_PSEUDOCOUNT)
            ).alias("suffix_block_rate"),
            bin_feature(log2(url_count)).alias("suffix_frequency"),
        )
    )
    feature_names = [*_lexical_features(), *_SUFFIX_FEATURES]
    trees = fit_trees(
        _with_features(training_df, suffix_stats_df), feature_names, "blocked", params
    )
    return UrlModel(trees, suffix_stats_df)


def classify_urls(
    pages_df: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_probability` columns for each `url`.

    The longest matching rule takes precedence. Ties go to the longer host, then to a block rule.
    Rules are inlined in the query plan, so they should be a hand-maintained list. If none matches,
    `rule` is null and the URL is blocked when the predicted probability exceeds 0.5.

    A URL that is null or lacks `://` gets an empty host and path and is classified as usual. All
    rows and columns are preserved, except that existing columns with the added names are replaced.
    """
    page_col = temp_column_name()
    result_col = temp_column_name()
    parsed_df = _with_url_parts(pages_df.select(struct("*").alias(page_col), "url"))
    scored_df = _with_features(parsed_df, model.suffixes).withColumns(
        {
            "block_probability": model.trees.probability(),
            "match": _best_matching_rule(rules),
        }
    )
    model_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    classified_df = scored_df.select(
        f"{page_col}.*",
        struct(
            "host",
            "path",
            col("match")[0].alias("rule"),
            coalesce(col("match")[1], model_verdict).alias("verdict"),
            "block_probability",
        ).alias(result_col),
    )
    return expand_struct(classified_df, col(result_col)).drop(result_col)


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the highest-priority matching rule, or null if none match."""
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK)
    )
    matches = (
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in reversed(sorted_rules)
    )
    return coalesce(*matches, lit(None).cast("array<string>"))


def _with_url_parts(df: DataFrame) -> DataFrame:
    parts = {
        "host": url_host("url"),
        "path": url_path("url"),
        "query": url_query("url"),
    }
    suffix = substring_index(substring_index("host", ".", -1), ":", 1)
    return df.withColumns({"url": null_to_empty("url"), **parts}).withColumn(
        "suffix", suffix
    )


def _with_features(parsed_df: DataFrame, suffix_stats_df: DataFrame) -> DataFrame:
    joined_df = salted_join(parsed_df, suffix_stats_df, ["suffix"], "left").fillna(
        0, _SUFFIX_FEATURES
    )
    return joined_df.withColumns(
        {name: bin_feature(value) for name, value in _lexical_features().items()}
    )


def _lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions, scaled so that integer bins give enough resolution."""

    def count_matches(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def digit_percent(column: str) -> Column:
        return try_divide(100.0 * count_matches(column, "[0-9]"), length(column))

    return {
        "length": 16 * log2(length("url") + 1),
        "host_length": length("host"),
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "host_credentials_or_port": count_matches("host", "[@:]"),
        "digit_ratio": digit_percent("url"),
        "host_digit_ratio": digit_percent("host"),
        "entropy": 16 * _entropy(col("url")),
        "host_entropy": 16 * _entropy(col("host")),
        "parameters": count_matches("query", "[^&;]+"),
        "escapes": count_matches("url", "%[0-9A-Fa-f]{2}"),
        "suffix_length": length("suffix"),
        "extension_length": length(regexp_extract("path", r"\.([^./]*+)\z", 1)),
    }


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of `text` in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    return when(
        text != "",
        aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term),
    )
