"""Lease-based locking of a checkpoint or warehouse directory across processes and machines."""

import logging
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError

from dealtrail.sources.paths import SharedPath

logger = logging.getLogger(__name__)

LEASE_SECONDS = 300


class ConcurrentRunError(RuntimeError):
    """Raised when another run holds a lease on the same directory."""


@contextmanager
def exclusive_run(
    folder: SharedPath, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Acquire an exclusive lease on a directory, or raise `ConcurrentRunError`.

    Each run writes its lease file before checking for others, so at least one of two concurrent
    runs detects the conflict. A heartbeat thread renews the lease while the run is active. The
    lease of a killed run expires after `lease_seconds` and is then ignored.
    """
    lease_dir = folder / "_leases"
    lease_file = lease_dir / uuid.uuid4().hex
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 5):
            try:
                lease_file.touch()
            except Py4JJavaError:
                logger.warning(
                    "Could not renew %s; trying again shortly",
                    lease_file,
                    exc_info=True,
                )

    heartbeat_thread = threading.Thread(
        target=renew_lease, name="lease-renewal", daemon=True
    )
    lease_file.touch()
    heartbeat_thread.start()
    try:
        # Both timestamps come from the file system, so clock skew between machines is harmless.
        expiry_cutoff = lease_file.modified_at() - lease_seconds
        for other in lease_dir.glob("*"):
            if (
                other.name != lease_file.name
                and (other.modified_at() or 0) >= expiry_cutoff
            ):
                raise ConcurrentRunError(
                    f"Another run is using {folder}. If that run was killed, its lease lapses "
                    f"within {lease_seconds} seconds."
                )
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_file.remove_marker()
