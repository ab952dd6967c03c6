"""Single-writer lock shared across threads and applications."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from tradelake.sources.location import Location

DEFAULT_LOCK_TIMEOUT = timedelta(minutes=30)
DEFAULT_LEASE = timedelta(minutes=2)
_POLL_SECONDS = 1.0


class LakeBusyError(RuntimeError):
    """Timed out waiting for another run to release the lock."""


class RunLock:
    """A re-entrant, lease-based lock backed by numbered lock files. ``patience`` is the acquisition timeout.

    The owner of the highest-numbered file holds the lock as long as it keeps renewing the lease. A killed
    run stops renewing, so once its lease expires another run acquires the lock with the next number.
    """

    def __init__(
        self,
        folder: Location,
        patience: timedelta = DEFAULT_LOCK_TIMEOUT,
        lease: timedelta = DEFAULT_LEASE,
    ):
        self._folder = folder
        self._patience = patience.total_seconds()
        self._lease = lease.total_seconds()
        self._among_threads = threading.Lock()
        self._owner: int | None = None

    @contextmanager
    def held(self) -> Iterator[None]:
        if self._owner == threading.get_ident():
            yield
            return
        deadline = time.monotonic() + self._patience
        if not self._among_threads.acquire(timeout=self._patience):
            raise LakeBusyError(f"another thread holds the lock in {self._folder}")
        try:
            with self._renewing(self._wait_for_ticket(deadline)):
                self._owner = threading.get_ident()
                yield
        finally:
            self._owner = None
            self._among_threads.release()

    def _wait_for_ticket(self, deadline: float) -> Location:
        while (lock_file := self._try_ticket()) is None:
            if time.monotonic() >= deadline:
                raise LakeBusyError(f"another run holds the lock in {self._folder}")
            time.sleep(_POLL_SECONDS)
        return lock_file

    def _try_ticket(self) -> Location | None:
        latest_no = max(map(int, self._folder.names()), default=0)
        lock_file = self._folder / str(latest_no + 1)
        try:
            if (
                latest_no
                and time.time()
                - (self._folder / str(latest_no)).modified_millis() / 1000
                < self._lease
            ):
                return None
            lock_file.create()
        except (FileExistsError, FileNotFoundError):
            return None
        return lock_file

    @contextmanager
    def _renewing(self, lock_file: Location) -> Iterator[None]:
        released = threading.Event()

        def renew_lease() -> None:
            while not released.wait(self._lease / 4):
                lock_file.touch()

        heartbeat_thread = threading.Thread(
            target=renew_lease, name="tradelake-lock", daemon=True
        )
        heartbeat_thread.start()
        try:
            yield
        finally:
            released.set()
            heartbeat_thread.join()
            lock_file.remove()
