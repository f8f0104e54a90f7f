"""Column expressions to hash lines for cross-document counts and to remove them by line number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    lower,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dealtrail.functions import ColumnOrName
from dealtrail.llm.text import bind_once, null_to_empty


def lines(text: ColumnOrName) -> Column:
    return split(null_to_empty(text), "\n")


def line_digests(words_by_line: Column) -> Column:
    """Return the `number`, `n_words` and `hash` of each non-blank line, ignoring case and spacing."""
    digests = transform(
        words_by_line,
        lambda line_words, line_number: struct(
            line_number.alias("number"),
            size(line_words).alias("n_words"),
            xxhash64(lower(concat_ws(" ", line_words))).alias("hash"),
        ),
    )
    return F.filter(digests, lambda digest: digest["n_words"] > 0)


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based `line_numbers`. A null array leaves the text unchanged."""

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(all_lines) - 1), line_numbers
        )
        return concat_ws(
            "\n",
            transform(remaining_numbers, lambda line_number: all_lines[line_number]),
        )

    return when(
        size(line_numbers) > 0, bind_once(lines(text), join_remaining_lines)
    ).otherwise(text)


def aggregate_line_removals(lines_to_remove: DataFrame) -> DataFrame:
    """Collect each `row`'s line `numbers` to remove, with line and word counts. Duplicate rows count once."""
    lines_by_row = lines_to_remove.groupBy("row").agg(
        collect_set(struct("number", "n_words")).alias("lines")
    )
    return lines_by_row.select(
        "row",
        col("lines.number").alias("numbers"),
        size("lines").cast("long").alias("n_lines_removed"),
        expr("aggregate(lines, 0L, (sum, line) -> sum + line.n_words)").alias(
            "n_words_removed"
        ),
    )
