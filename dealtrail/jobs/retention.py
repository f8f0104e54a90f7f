"""Find expired data files that are eligible for cleanup.

The library never deletes or overwrites table data, so in-flight queries are safe and bad runs can
be debugged. Choosing a retention period and deleting the files is left to the caller.
"""

from dealtrail.jobs.incremental import IncrementalSnapshot
from dealtrail.sources.loads import find_load_folders
from dealtrail.sources.paths import SharedPath
from dealtrail.tables import INCREMENTAL_FOLDER, SNAPSHOT


def find_expired_paths(root: SharedPath) -> list[SharedPath]:
    """Return the superseded or orphaned paths under a warehouse or streaming job root."""
    expired_loads = [
        path for table in find_load_folders(root) for path in table.expired()
    ]
    return (
        expired_loads
        + IncrementalSnapshot(root / INCREMENTAL_FOLDER / SNAPSHOT).expired_days()
    )
