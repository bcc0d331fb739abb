"""Lease-based locking that prevents concurrent runs from writing to the same table."""

from __future__ import annotations

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from cupel.errors import LeaseExpiredError, TableBusyError
from cupel.folders import Folder

log = logging.getLogger(__name__)

# Safety margin: the holder treats its lease as expired after this fraction of the expiry time.
_LEASE_VALIDITY_FRACTION = 0.8


class Lease:
    """A time-limited lock on a folder. It expires permanently if not renewed in time."""

    def __init__(self, folder: Folder, name: str, expiry: float) -> None:
        self._folder = folder
        self._name = name
        self._trusted = _LEASE_VALIDITY_FRACTION * expiry
        self._held_until = time.time() + self._trusted
        folder.touch(name)

    def renew(self) -> None:
        """Touch the lease file as a heartbeat, and extend the lease if it is still valid."""
        start_time = time.time()
        self._folder.touch(self._name)
        if time.time() <= self._held_until:
            self._held_until = start_time + self._trusted

    def require_held(self) -> None:
        """Raise if the lease has expired, since another run may have acquired the lock."""
        if time.time() > self._held_until:
            raise LeaseExpiredError(
                f"the claim on {self._folder.location()} has lapsed"
            )


@contextmanager
def exclusive(
    folder: Folder, *, patience: float = 3600, expiry: float = 300
) -> Iterator[Lease]:
    """Hold an exclusive lock on ``folder`` for the duration of the block.

    Each run creates its lease file before checking for others, so at least one of two competing
    runs detects the conflict and backs off. This does not require atomic file creation.
    Acquisition times out after ``patience`` seconds. A lease that has not been renewed for
    ``expiry`` seconds is considered stale and is ignored.
    """
    deadline = time.monotonic() + patience
    while True:
        with folder.temporary("claim") as name:
            lease = Lease(folder, name, expiry)
            lease_mtimes = folder.modified("claim-*")
            now = lease_mtimes.pop(name)
            if all(now - renewed_at > expiry for renewed_at in lease_mtimes.values()):
                with _auto_renew_lease(lease, expiry / 5):
                    yield lease
                return
        if time.monotonic() >= deadline:
            raise TableBusyError(f"another run holds {folder.location()}")
        time.sleep(random.uniform(0.2, 2.0))


@contextmanager
def _auto_renew_lease(claim: Lease, interval: float) -> Iterator[None]:
    stop_event = threading.Event()

    def run_heartbeat() -> None:
        while not stop_event.wait(interval):
            try:
                claim.renew()
            except Exception:
                log.warning("could not renew a claim; trying again", exc_info=True)

    heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
