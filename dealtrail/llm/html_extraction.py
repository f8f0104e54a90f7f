"""Extract the main text of web pages using a per-host consensus on the content's DOM path.

Scoring a page in isolation is unreliable: comments or a site-wide notice may outscore a short
article. Since a host renders its pages from a few templates, its pages vote on the article's path.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    inline,
    make_valid_utf8,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from dealtrail.llm.page_layout import Page
from dealtrail.llm.rows import temp_column_name, expand_struct
from dealtrail.llm.text import null_to_empty, url_host
from dealtrail.llm.workspace import Workspace, materialize_result
from dealtrail.operators.skew import salted_join

# A selected path needs at least this share of its host's votes, so a host has at most ten paths.
MIN_VOTE_SHARE = 0.1
MIN_DISTINCT_TEXTS = 2

_CANDIDATES_PER_PAGE = 3
_PATH_VOTES_TYPE = pa.list_(
    pa.struct({"path": pa.string(), "digest": pa.binary(), "vote": pa.int64()})
)
_EXTRACTION_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "content_path": pa.string(), "by_consensus": pa.bool_()}
)

# Votes are integers so that their sums do not depend on task order.
_VOTES_PER_PAGE = 1_000


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add each page's article `text`, its `content_path` and a `by_consensus` flag.

    `pages` has `url` and `html` columns. `paths` is the output of `vote_on_paths`, computed from
    `pages` by default. Each page uses the first of its host's paths that yields text, falling back
    to its own highest-scoring container (the first one on a tie). Menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles, hidden elements and reader comments are excluded.
    Character references are decoded, and block boundaries and whitespace collapse to single spaces.

    Null or empty HTML, or a page with only boilerplate, yields an empty text and a null path. All
    rows and columns are preserved, except that existing columns with the added names are replaced.
    """

    @arrow_udf(from_arrow_type(_EXTRACTION_RESULT_TYPE))
    def extract(html_batch: pa.Array, paths_batch: pa.Array) -> pa.Array:
        rows = zip(html_batch, paths_batch, strict=True)
        return pa.array(
            [
                _extract_page_text(html.as_py(), host_paths.as_py() or [])
                for html, host_paths in rows
            ],
            _EXTRACTION_RESULT_TYPE,
        )

    host_col = temp_column_name()
    paths_col = temp_column_name()
    paths = (vote_on_paths(pages) if paths is None else paths).select("host", "paths")
    with_host = pages.withColumn(host_col, url_host("url"))
    with_paths = salted_join(
        with_host, paths.toDF(host_col, paths_col), [host_col], "left"
    )
    return expand_struct(with_paths, extract(_sanitized_html(), paths_col)).drop(
        host_col, paths_col
    )


def vote_on_paths(pages: DataFrame) -> DataFrame:
    """Return each `host` with its selected `paths`, sorted by votes descending, then alphabetically.

    Each page splits its vote among its top containers in proportion to their scores. Votes are
    deduplicated by text within a path, so neither static template text nor duplicate pages can win.
    The path with the most votes is selected, as is any other that gets a majority on the pages that
    vote for it, such as the path of a second template. Pages without a host are ignored.
    """

    @arrow_udf(from_arrow_type(_PATH_VOTES_TYPE))
    def compute_votes(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_path_votes(html.as_py()) for html in html_batch], _PATH_VOTES_TYPE
        )

    with Workspace(pages.sparkSession) as workspace:
        path_votes = workspace.materialize(
            pages.select(url_host("url").alias("host"), "html")
            .where("host != ''")
            .select("host", inline(compute_votes(_sanitized_html())))
            .groupBy("host", "path", "digest")
            .agg(F.max("vote").alias("vote"))
            .groupBy("host", "path")
            .agg(F.sum("vote").alias("votes"), count("*").alias("texts"))
            .where(col("texts") >= MIN_DISTINCT_TEXTS)
        )
        host_totals = workspace.materialize(
            path_votes.groupBy("host").agg(
                F.sum("votes").alias("cast"), F.max("votes").alias("most")
            )
        )
        votes = col("votes")
        is_top_or_majority = (votes == col("most")) | (
            2 * votes > _VOTES_PER_PAGE * col("texts")
        )
        ranked = sort_array(collect_list(struct(-votes, "path")))
        return materialize_result(
            salted_join(path_votes, host_totals, ["host"], "inner")
            .where(is_top_or_majority & (votes >= MIN_VOTE_SHARE * col("cast")))
            .groupBy("host")
            .agg(ranked["path"].alias("paths"))
        )


def _sanitized_html() -> Column:
    return make_valid_utf8(null_to_empty("html"))


def _compute_path_votes(html: str) -> list[tuple[str, bytes, int]]:
    page = Page(html)
    candidates = page.best_containers(_CANDIDATES_PER_PAGE)
    total_score = sum(container.score for container in candidates)
    return [
        (
            container.path,
            xxhash.xxh3_64_digest(page.text([container]).encode()),
            max(1, round(_VOTES_PER_PAGE * container.score / total_score)),
        )
        for container in candidates
    ]


def _extract_page_text(
    html: str, host_paths: list[str]
) -> tuple[str, str | None, bool]:
    page = Page(html)
    for path in host_paths:
        if text := page.text(page.at_path(path)):
            return text, path, True
    for container in page.best_containers(1):
        return page.text(page.at_path(container.path)), container.path, False
    return "", None, False
