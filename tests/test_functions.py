from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from dealtrail.functions import clock
from dealtrail.functions.numbers import rounded_ratio
from dealtrail.functions.stages import stage_rank, win_probability
from dealtrail.sources.frames import create_literal_df
from tests.builders import at


def evaluate_expression(spark, expression, schema: str, rows: list) -> list:
    input_rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return (
        create_literal_df(spark, input_rows, schema)
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def test_parse_iso_timestamp_defaults_to_utc_without_offset(spark):
    expected = {
        "2024-03-01T08:00:00+08:00": at(0),
        "2024-03-01T08:00:00+0800": at(0),
        "2024-02-29T19:00-05:00": at(0),
        "2024-03-01T00:00:00.000001Z": at(0).replace(microsecond=1),
        "2024-03-10T02:30:00": at(9 * 24 + 2.5),
        "2024-03-01 01:30": at(1.5),
        "2024-03-01": at(0),
        **dict.fromkeys(
            ["2024-02-30T00:00:00Z", "01/03/2024", "1709251200", "2024", "10:30"]
        ),
        **dict.fromkeys(["now", "", None]),
    }
    parsed = evaluate_expression(
        spark, clock.parse_iso_timestamp(col("text")), "text string", list(expected)
    )
    assert dict(zip(expected, parsed, strict=True)) == expected


def test_timestamp_formatting_omits_zero_fractional_seconds(spark):
    timestamps = [at(16), at(16).replace(microsecond=250_000), None]
    assert evaluate_expression(
        spark, clock.format_iso_timestamp("t", 8), "t timestamp", timestamps
    ) == [
        "2024-03-02T00:00:00+08:00",
        "2024-03-02T00:00:00.250000+08:00",
        None,
    ]
    assert evaluate_expression(
        spark, clock.format_local_timestamp("t"), "t timestamp", timestamps
    ) == [
        "2024-03-01 16:00:00",
        "2024-03-01 16:00:00.25",
        None,
    ]


def test_utc_date_truncates_to_utc_midnight(spark):
    timestamps = [at(0), at(-1e-9), datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC)]
    dates = evaluate_expression(spark, clock.utc_date("t"), "t timestamp", timestamps)
    assert dates == [date(2024, 3, 1), date(2024, 2, 29), date(1969, 12, 31)]


def test_elapsed_hours_truncates_and_ignores_daylight_saving(spark):
    intervals = [(at(0), at(10.5)), (at(0.9), at(2.1)), (at(0), at(480)), (None, at(1))]
    hours = evaluate_expression(
        spark, clock.elapsed_hours("a", "b"), "a timestamp, b timestamp", intervals
    )
    assert hours == [10, 1, 480, None]


def test_rounded_ratio_rounds_half_up_without_double_rounding(spark):
    pairs = [
        ("1", 8),
        ("-1", 8),
        ("15", 24),
        ("4999999.99", 10**9),
        ("0", 3),
        ("1e17", 3),
    ]
    rows = [(Decimal(amount), count) for amount, count in pairs]
    expected = [
        (amount / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount, count in rows
    ]
    ratio = rounded_ratio(col("amount"), col("n"))
    schema = "amount decimal(30,2), n bigint"
    assert evaluate_expression(spark, ratio, schema, rows) == expected
    assert evaluate_expression(spark, ratio, schema, [(Decimal(1), 0), (None, 1)]) == [
        None,
        None,
    ]


def test_stage_rank_and_win_probability_require_exact_stage_match(spark):
    stages = ["Enquiry", "Invoiced", "Lost", "quoted", "Won ", None]
    assert evaluate_expression(spark, stage_rank("s"), "s string", stages) == [
        1,
        4,
        None,
        None,
        None,
        None,
    ]
    probabilities = evaluate_expression(spark, win_probability("s"), "s string", stages)
    assert probabilities == [Decimal("0.1"), 1, 0, 0, 0, 0]
