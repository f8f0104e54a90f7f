"""Atomic writes for file-based tables.

Overwriting Parquet in place corrupts a table if the job fails mid-write. Instead, each write (a
*load*) goes to a new numbered subdirectory and becomes visible only once an empty commit marker
with the same name exists in the table's `_committed` directory. Existing data is never modified
or deleted.
"""

import uuid
from dataclasses import dataclass

from dealtrail.sources.paths import SharedPath

# Label for a load that contains a full table snapshot and supersedes all earlier loads.
FULL_LOAD = "full"

_COMMIT_MARKER_DIR = "_committed"


def is_full_load(label: str) -> bool:
    """Return whether the label denotes a full load, ignoring any suffix after a dash."""
    return label.partition("-")[0] == FULL_LOAD


@dataclass(frozen=True)
class Load:
    """A directory of data files from a single write, named `<number>.<label>.<attempt>`."""

    folder: SharedPath

    @property
    def number(self) -> int:
        return int(self.folder.name.split(".")[0])

    @property
    def label(self) -> str:
        return self.folder.name.split(".")[1]

    def commit(self) -> None:
        (self.folder.parent / _COMMIT_MARKER_DIR / self.folder.name).touch()


class LoadFolder:
    """Manages the loads of one table. Supports a single writer and concurrent readers."""

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self._markers = folder / _COMMIT_MARKER_DIR

    def committed(self, label: str = "*") -> list[Load]:
        """Return committed loads in order. Filter by `label` to check if a retry can be skipped."""
        names = sorted(marker.name for marker in self._markers.glob(f"*.{label}.*"))
        return [Load(self.folder / name) for name in names]

    def live(self) -> list[Load]:
        """Return the active loads: the latest full load, if any, and all subsequent loads."""
        loads = self.committed()
        start = max(
            (i for i, load in enumerate(loads) if is_full_load(load.label)), default=0
        )
        return loads[start:]

    def last_number(self) -> int:
        """Return the latest committed load number, or 0 if there is none."""
        return max((load.number for load in self.committed()), default=0)

    def begin(self, label: str) -> Load:
        """Allocate a path for the next load. The caller must write the data and then commit it."""
        if not label.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"A label may hold letters, digits, '-' and '_' only: {label!r}"
            )
        return Load(
            self.folder / f"{self.last_number() + 1:08d}.{label}.{uuid.uuid4().hex[:8]}"
        )

    def expired(self) -> list[SharedPath]:
        """Return the data directories and commit markers of superseded and abandoned loads."""
        active_loads = self.live()
        if not active_loads:
            return []
        active_names = {load.folder.name for load in active_loads}
        return [
            path
            for path in self.folder.glob("[0-9]*.*.*") + self._markers.glob("*")
            if path.name not in active_names
            and Load(path).number <= active_loads[-1].number
        ]


def find_load_folders(root: SharedPath, max_depth: int = 3) -> list[LoadFolder]:
    """Find all table directories up to `max_depth` levels below `root`."""
    patterns = ("*/" * level + _COMMIT_MARKER_DIR for level in range(max_depth + 1))
    return [
        LoadFolder(marker_dir.parent)
        for pattern in patterns
        for marker_dir in root.glob(pattern)
    ]
