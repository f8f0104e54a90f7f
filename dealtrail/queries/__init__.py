"""Query entry points over a data directory, each a function of `(spark, data_dir)`.

Queries that write tables use shared scratch space, which lasts until the application ends. To
persist the tables, call the underlying job with your own warehouse or directory.
"""

from datetime import UTC, date, datetime

# Default reporting period: its last day and its exclusive end timestamp.
AS_OF = date(2024, 4, 30)
CUTOFF = datetime(2024, 5, 1, tzinfo=UTC)
