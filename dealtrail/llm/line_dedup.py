"""Remove boilerplate lines that are duplicated across many sites, such as notices and licences."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    equal_null,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    transform,
    xxhash64,
)

from dealtrail.llm.lines import (
    line_digests,
    lines,
    aggregate_line_removals,
    remove_lines,
)
from dealtrail.llm.rows import row_key, join_results
from dealtrail.llm.text import words
from dealtrail.llm.workspace import Workspace, materialize_result
from dealtrail.operators.skew import salted_join

# Estimates within this many standard errors of the threshold are verified with an exact count.
_HLL_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove from `text` each line that occurs on at least `min_sites` distinct sites.

    Adds `n_lines_removed` and `n_words_removed`. Line comparison ignores case and spacing, and
    lines with no words are always kept. Duplicates within a site count once, and null counts as a
    single site. With `keep_first`, each line is kept in the document with the lowest id that
    contains it, so that one copy of an article mirrored on many sites is retained.

    All rows are returned, even if no text remains. Null and empty texts are unchanged. Other
    columns are preserved, except that existing columns with the added names are replaced.
    """
    if min_sites < 1:
        raise ValueError(f"min_sites must be positive, not {min_sites}")
    join_key = row_key(site_col)
    with Workspace(docs.sparkSession) as workspace:
        occurrences = workspace.materialize(
            docs.select(
                join_key.alias("row"),
                xxhash64(site_col).alias("site"),
                inline(line_digests(transform(lines("text"), words))),
            )
        )
        boilerplate = _find_boilerplate_lines(
            occurrences, min_sites, sketch_bits, workspace
        )
        lines_to_remove = salted_join(occurrences, boilerplate, ["hash"], "inner")
        if keep_first:
            lines_to_remove = lines_to_remove.where(
                ~equal_null("row.doc_id", "first_id")
            )
        removals = materialize_result(aggregate_line_removals(lines_to_remove))
    return join_results(
        docs,
        join_key,
        removals,
        lambda removal: {
            "text": remove_lines(col("text"), removal["numbers"]),
            "n_lines_removed": coalesce(removal["n_lines_removed"], lit(0)),
            "n_words_removed": coalesce(removal["n_words_removed"], lit(0)),
        },
    )


def _find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int, workspace: Workspace
) -> DataFrame:
    """Return the `hash` and `first_id` of lines that occur on at least `min_sites` sites.

    HyperLogLog sketches are merged before the shuffle, so even a line on every page costs only one
    small sketch per task. Exact distinct counts are computed only for lines near the threshold.
    """
    margin = 1 + min_sites * _HLL_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    candidates = workspace.materialize(
        occurrences.groupBy("hash")
        .agg(
            hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("estimate"),
            F.min("row.doc_id").alias("first_id"),
        )
        .where(col("estimate") >= min_sites - margin)
    )
    is_above_margin = col("estimate") > min_sites + margin
    borderline = candidates.where(~is_above_margin).select("hash", "first_id")
    confirmed = (
        salted_join(occurrences.select("hash", "site"), borderline, ["hash"], "inner")
        .groupBy("hash", "first_id")
        .agg(count_distinct("site").alias("sites"))
        .where(col("sites") >= min_sites)
    )
    above_margin = candidates.where(is_above_margin).select("hash", "first_id")
    return workspace.materialize(above_margin.unionByName(confirmed.drop("sites")))
