"""Business constants shared by all models. String comparisons always use exact matching."""

from decimal import Decimal

# Deal stages.
ENQUIRY = "Enquiry"
QUOTED = "Quoted"
WON = "Won"
INVOICED = "Invoiced"
LOST = "Lost"

# Stage groups, each in business order.
FUNNEL_STAGES = (ENQUIRY, QUOTED, WON, INVOICED)
ALL_STAGES = (*FUNNEL_STAGES, LOST)
OPEN_STAGES = (ENQUIRY, QUOTED)
WON_STAGES = (WON, INVOICED)
UNFINISHED_STAGES = (ENQUIRY, QUOTED, WON)
TERMINAL_STAGES = (INVOICED, LOST)

# Weight applied to a deal's amount in the forecast, by stage. Other stages have a weight of 0.
WIN_PROBABILITIES = {
    ENQUIRY: Decimal("0.1"),
    QUOTED: Decimal("0.3"),
    WON: Decimal("0.7"),
    INVOICED: Decimal("1.0"),
}

# A stage is a bottleneck, and a deal is stalled, above this multiple of the typical duration.
SLOW_THRESHOLD_FACTOR = 1.5

# Event types that mark a deal entering or leaving a stage.
DEAL_CREATED = "deal_created"
STAGE_CHANGED = "stage_changed"
DEAL_LOST = "deal_lost"
TRANSITION_EVENT_TYPES = (STAGE_CHANGED, DEAL_LOST)
BOUNDARY_EVENT_TYPES = (DEAL_CREATED, *TRANSITION_EVENT_TYPES)

# Producers write event timestamps in Malaysian time, UTC+08:00.
WIRE_UTC_OFFSET_HOURS = 8
