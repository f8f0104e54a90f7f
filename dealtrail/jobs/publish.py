"""Publish events from a CRM outbox to a topic."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dealtrail.plans.wire import SEND_ORDER, encode_events
from dealtrail.sources.topics import SendError, Topic

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryReport:
    """Counts of `delivered` (acknowledged) and `failed` (rejected, timed out or unsent) records."""

    delivered: int
    failed: int


class DeliveryError(RuntimeError):
    """Raised when delivery is incomplete. `undelivered` contains the outbox rows to retry."""

    def __init__(self, report: DeliveryReport, undelivered: DataFrame):
        super().__init__(
            f"{report.failed} records were not delivered ({report.delivered} were)"
        )
        self.report = report
        self.undelivered = undelivered


def publish(outbox: DataFrame, topic: Topic) -> DeliveryReport:
    """Send all outbox events, in event order within each deal, or raise `DeliveryError`.

    After a failure, the acknowledged records are a prefix of each deal's events, so retrying the
    rest preserves ordering. An unacknowledged record may still have been delivered. Resending it
    is safe because silver deduplicates by event id, keeping the first arrival.
    """
    try:
        report = _build_delivery_report(
            outbox, topic.send(encode_events(outbox), SEND_ORDER)
        )
    except SendError as error:
        undelivered = outbox.join(
            error.unconfirmed.select("outbox_id"), "outbox_id", "left_semi"
        )
        raise DeliveryError(
            _build_delivery_report(outbox, error.confirmed), undelivered
        ) from error
    if report.failed:
        raise DeliveryError(report, outbox)
    return report


def _build_delivery_report(outbox: DataFrame, delivered: int) -> DeliveryReport:
    report = DeliveryReport(delivered, failed=outbox.count() - delivered)
    logger.info("Delivered %d records; %d failed", report.delivered, report.failed)
    return report
