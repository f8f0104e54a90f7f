"""Test that models beat baselines on holdout data, avoid data leakage and score every row."""

import numpy as np
import pytest

from dealtrail.plans import models
from dealtrail.queries import estimates
from dealtrail.queries.definitions import expand_includes, load_sql
from dealtrail.sources.frames import create_literal_df
from tests.builders import (
    event,
    add_arrival_metadata,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql


def log_loss(labels, probabilities) -> float:
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_win_model_beats_per_vertical_win_rate_baseline(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    initial_vertical_sql = """
        SELECT deal_id, first(coalesce(deal_vertical, '') ORDER BY step) AS vertical
        FROM (${placeable_events}) WHERE event_type = 'deal_created' GROUP BY deal_id
    """
    verticals = run_sql(expand_includes(initial_vertical_sql), data_dir).to_pandas()
    deals = (
        estimates.deal_win_model(spark, data_dir).toArrow().to_pandas().merge(verticals)
    )
    train, test = (deals[deals.data_split == split] for split in ("train", "test"))

    wins_by_vertical = train.is_won.astype(int).groupby(train.vertical)
    baseline = test.vertical.map(
        (wins_by_vertical.sum() + 1) / (wins_by_vertical.count() + 2)
    )
    labels = test.is_won.astype(bool)
    assert min(len(train), len(test)) >= 1000
    assert log_loss(labels, test.win_probability) <= 0.99 * log_loss(labels, baseline)


def test_duration_model_beats_per_stage_median_baseline(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    visits = estimates.stage_duration_model(spark, data_dir).toArrow().to_pandas()
    train, test = (visits[visits.data_split == split] for split in ("train", "test"))
    baseline = test.stage.map(train.groupby("stage").actual_hours.median())
    model_mae = (test.actual_hours - test.predicted_hours).abs().mean()
    assert min(len(train), len(test)) >= 1000
    assert model_mae <= 0.9 * (test.actual_hours - baseline).abs().mean()


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_deal_and_visit_is_labelled_and_scored(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    deals = estimates.deal_win_model(spark, data_dir).toArrow()
    expected = run_sql(load_sql("deal_outcomes"), data_dir)
    assert_same_rows(deals.drop_columns("win_probability"), expected)
    assert all(
        0 < probability < 1 for probability in deals["win_probability"].to_pylist()
    )

    visits = estimates.stage_duration_model(spark, data_dir).toArrow()
    expected = run_sql(load_sql("visit_lengths"), data_dir)
    assert_same_rows(visits.drop_columns("predicted_hours"), expected)
    assert all(0 <= hours < np.inf for hours in visits["predicted_hours"].to_pylist())


def test_holdout_outcomes_do_not_leak_into_predictions(spark, tmp_path_factory):
    def compute_scores(hours: int, outcome: str) -> list[float]:
        events = [
            event("a", -90, "Enquiry"),
            event("a", -80, "Enquiry>Invoiced"),
            event("held out", 0, "Enquiry"),
            event("held out", hours, f"Enquiry>{outcome}"),
            event(
                "unseen",
                1,
                "Enquiry",
                deal_owner=None,
                deal_value=None,
                deal_vertical="new",
            ),
        ]
        output_dir = tmp_path_factory.mktemp("deals")
        data_dir = write_tables(
            output_dir, staged_deal_events=add_arrival_metadata(events)
        )
        probabilities = collect_sorted_rows(
            estimates.deal_win_model(spark, data_dir), "deal_id", "win_probability"
        )
        visits_df = estimates.stage_duration_model(spark, data_dir)
        durations = collect_sorted_rows(visits_df, "deal_id", "predicted_hours")
        return [score for _, score in probabilities + durations]

    assert compute_scores(2, "Invoiced") == pytest.approx(compute_scores(900, "Lost"))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_owners_are_assigned_to_nearest_centroid(spark, sample_data, scale):
    data_dir = str(sample_data / scale)
    result = estimates.owner_segments(spark, data_dir).toArrow()
    expected = run_sql(load_sql("rated_owners"), data_dir)
    assert_same_rows(result.drop_columns("segment_id"), expected)

    deal_counts, win_rates, avg_values, segment_ids = (
        result.drop_columns("deal_owner").to_pandas().to_numpy(float).T
    )
    features = np.column_stack(
        [np.log(deal_counts), win_rates, np.log1p(np.maximum(avg_values, 0))]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[segment_ids == i].mean(axis=0) for i in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segment_ids).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), segment_ids.astype(int)].sum()
        <= 0.7 * (features**2).sum()
    )


@pytest.mark.parametrize(
    ("figures", "segments"),
    [
        ([(4, 50, 100)], 0),
        ([(5, 50, -100)], 1),
        (6 * [(5, 50, 100)], 1),
        (3 * [(5, 20, 0), (900, 20, 0)], 2),
    ],
)
def test_owners_with_identical_features_share_a_segment_on_small_inputs(
    spark, figures, segments
):
    rows = [(None, 9, 0, 0)] + [(f"owner {i}", *row) for i, row in enumerate(figures)]
    schema = (
        "deal_owner string, total_deals bigint, win_rate double, avg_deal_value double"
    )
    result = collect_sorted_rows(
        models.cluster_owners(create_literal_df(spark, rows, schema))
    )
    assert (
        len({row[1:] for row in result}) == len({row[-1] for row in result}) == segments
    )
