"""Table names. The warehouse identifies each table as `<layer>.<table>`."""

LAYERS = ("bronze", "silver", "gold")

BRONZE = "bronze.raw_deal_events"

SILVER = "silver.deal_events"
STAGING_VIEW = "silver.staged_deal_events"
VALID_EVENTS = "silver.valid_deal_events"
QUARANTINE = "silver.quarantined_deal_events"

# Gold models, in build order.
DIMENSION = "dim_deals"
TRANSITIONS = "stage_transitions"
SNAPSHOT = "daily_deal_snapshot"
FUNNEL = "conversion_funnel"
VELOCITY = "stage_velocity"
REPS = "rep_performance"
FORECAST = "revenue_forecast"
MARTS = (FUNNEL, VELOCITY, REPS, FORECAST)
GOLD_MODELS = (DIMENSION, TRANSITIONS, SNAPSHOT, *MARTS)

QUALITY_REPORT = "audit.gold_quality"

# Warehouse directory for tables that are merged incrementally rather than overwritten.
INCREMENTAL_FOLDER = "incremental"


def gold(model: str) -> str:
    return f"gold.{model}"


# The nine tables that a refresh maintains, keyed by the names used in reports.
REFRESHED_TABLES = {"bronze": BRONZE, "silver": SILVER} | {
    name: gold(name) for name in GOLD_MODELS
}
