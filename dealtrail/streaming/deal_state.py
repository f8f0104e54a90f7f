"""Streaming jobs for current deal state, sliding-window metrics and the weighted forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, window

from dealtrail.functions.numbers import sum_money, row_count, round_to_cents
from dealtrail.functions.stages import is_creation, is_transition_to, win_probability
from dealtrail.plans.events import last_event, filter_valid_events
from dealtrail.plans.history import DEAL_STATE_COLUMNS, select_deal_states
from dealtrail.schemas import EVENT_ORDER
from dealtrail.sources.paths import SharedPath
from dealtrail.sources.plain_table import AtomicTable
from dealtrail.streaming.deal_history import DealHistoryJob
from dealtrail.streaming.live_table import StreamingAggregate
from dealtrail.vocabulary import LOST, WON

_STATE_CHANGE_COLUMNS = (
    "deal_id",
    *EVENT_ORDER,
    "new_stage",
    "deal_value",
    "deal_vertical",
)


class LatestDealState(StreamingAggregate):
    """The latest state of each deal by event time. A late event never overwrites a newer one."""

    reads = (*_STATE_CHANGE_COLUMNS, "deal_owner", "deal_name")
    key = ("deal_id",)
    schema = """
        deal_id string, deal_owner string, deal_name string, deal_value decimal(10,2),
        deal_stage string, deal_vertical string, first_event_at timestamp,
        last_event_at timestamp, event_count bigint
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        deals = (
            select_deal_states(filter_valid_events(stream))
            .groupBy("deal_id")
            .agg(
                last_event(*DEAL_STATE_COLUMNS).alias("last"),
                F.min("event_timestamp").alias("first_event_at"),
                row_count().alias("event_count"),
            )
        )
        return deals.select("*", "last.*").withColumnRenamed(
            "event_timestamp", "last_event_at"
        )


class SlidingWindowWins(StreamingAggregate):
    """Deals created, won and lost per vertical in 7-day windows sliding daily at UTC midnight."""

    reads = (
        "event_timestamp",
        "event_type",
        "new_stage",
        "deal_value",
        "deal_vertical",
    )
    key = ("period_start", "deal_vertical")
    buckets = 1
    schema = """
        period_start timestamp, period_end timestamp, deal_vertical string, creations bigint,
        wins bigint, losses bigint, won_value decimal(38,2)
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_df = (
            stream.where(is_creation() | is_transition_to(WON, LOST))
            .groupBy(window("event_timestamp", "7 days", "1 day"), "deal_vertical")
            .agg(
                count_if(is_creation()).alias("creations"),
                count_if(is_transition_to(WON)).alias("wins"),
                count_if(is_transition_to(LOST)).alias("losses"),
                sum_money("deal_value", where=is_transition_to(WON)).alias("won_value"),
            )
        )
        return window_df.selectExpr(
            "window.start AS period_start", "window.end AS period_end", "*"
        )


class StreamingForecast(DealHistoryJob):
    """The weighted forecast per vertical and stage, published after each micro-batch.

    The forecast is updated incrementally, never recomputed. For each affected deal, the previous
    state is retracted from the published totals and the current state is added.
    """

    reads = _STATE_CHANGE_COLUMNS

    def __init__(self, job_dir: SharedPath):
        super().__init__(job_dir)
        self.forecast = AtomicTable(
            job_dir / "table",
            """deal_vertical string, deal_stage string, deal_count bigint,
               total_value decimal(38,2), weighted_value decimal(38,2)""",
        )

    def relevant(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(stream).withColumnRenamed("new_stage", "deal_stage")

    def apply(self, history_df: DataFrame, batch_id: int) -> None:
        state_columns = ("deal_vertical", "deal_stage", "deal_value")
        deals = history_df.groupBy("deal_id").agg(
            last_event(*state_columns).alias("now"),
            last_event(*state_columns, where=~col("is_new")).alias("before"),
        )
        changelog_df = deals.selectExpr("stack(2, now, 1, before, -1) AS (state, sign)")
        deltas_df = changelog_df.where(col("state.deal_stage") != LOST).selectExpr(
            "state.deal_vertical",
            "state.deal_stage",
            "sign AS deal_count",
            "sign * state.deal_value AS total_value",
        )
        total_value = sum_money("total_value")
        forecast_df = (
            deltas_df.unionByName(self.read().drop("weighted_value"))
            .groupBy("deal_vertical", "deal_stage")
            .agg(
                F.sum("deal_count").alias("deal_count"),
                total_value.alias("total_value"),
                round_to_cents(total_value * win_probability("deal_stage")).alias(
                    "weighted_value"
                ),
            )
        )
        self.forecast.replace_once(
            forecast_df.where("deal_count > 0"), f"batch-{batch_id}"
        )

    def read(self) -> DataFrame:
        return self.forecast.read()
