"""One writer at a time for a folder, also when writers are killed.

A writer takes the next number by creating that lease file, which only one can
do, and keeps the file's time fresh while it works. A lease that isn't renewed
for `seconds` has expired, and the next writer may take a higher number. A
writer that was only paused then finds a higher number than its own and may not
publish any more. The lease doesn't depend on who holds it: a job started twice
under one name is two writers.

Clocks of the machines must agree to well within `seconds`."""

from __future__ import annotations

import contextlib
import threading
import time
from collections.abc import Iterator

from gatehouse.sources.files import SharedFiles

LEASE_SECONDS = 120.0
ENDED = 1.0  # the time of a lease that was given back


class StoreBusy(RuntimeError):
    """Another writer is active."""


class LeaseLost(RuntimeError):
    """This writer was replaced, and must not publish."""


class WriterLease:
    def __init__(self, files: SharedFiles, folder: str, seconds: float = LEASE_SECONDS):
        self.files, self.folder, self.seconds = files, folder, seconds
        self.number: int | None = None
        self._thread = threading.RLock()  # threads that share this object take turns too

    def _newest(self) -> int:
        numbers = [int(name) for name in self.files.names(self.folder)]
        return max(numbers, default=0)

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:012d}"

    def _take(self) -> bool:
        newest = self._newest()
        if newest and time.time() - self.files.modified(self._path(newest)) < self.seconds:
            return False
        if self.files.create(self._path(newest + 1)):
            self.number = newest + 1
        return self.number is not None

    def check(self) -> None:
        """Raise unless this writer still holds the lease."""
        if self.number is None or self._newest() != self.number:
            raise LeaseLost(f"another writer has taken over {self.folder}")

    def _renew(self, number: int, stop: threading.Event) -> None:
        while not stop.wait(self.seconds / 4):
            with contextlib.suppress(Exception):  # the next renewal may succeed; an expired lease is noticed by check()
                self.files.set_modified(self._path(number), time.time())

    @contextlib.contextmanager
    def held(self, patience: float | None = None) -> Iterator[None]:
        """Hold the lease for a block. Waits up to `patience` seconds for an
        active writer, by default long enough to outlive one that was killed."""
        patience = 2 * self.seconds if patience is None else patience
        deadline = time.monotonic() + patience
        if not self._thread.acquire(timeout=patience):
            raise StoreBusy(f"another thread writes to {self.folder}")
        try:
            if self.number is not None:  # a block inside another of the same writer
                yield
            else:
                with self._held_until_done(deadline):
                    yield
        finally:
            self._thread.release()

    @contextlib.contextmanager
    def _held_until_done(self, deadline: float) -> Iterator[None]:
        while not self._take():
            if time.monotonic() >= deadline:
                raise StoreBusy(f"another writer holds {self.folder}")
            time.sleep(min(1.0, self.seconds / 4))
        number, stop = self.number, threading.Event()
        renewal = threading.Thread(target=self._renew, args=(number, stop), daemon=True)
        renewal.start()
        try:
            yield
        finally:
            stop.set()
            renewal.join()
            self.number = None
            self.files.set_modified(self._path(number), ENDED)
