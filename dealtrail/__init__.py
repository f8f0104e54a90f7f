"""CRM deal-event analytics on Spark: ingestion, cleaning, deal history, marts and checks."""

__version__ = "0.1.0"
