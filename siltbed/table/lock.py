"""Table-level writer lock for mutual exclusion across threads, applications and machines."""

import logging
import random
import threading
import time
from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Self

from py4j.protocol import Py4JError

from siltbed.storage import TemporaryFolder, Storage, unique_name
from siltbed.table.spec import SECONDS_PER_DAY

_LOG = logging.getLogger(__name__)
_WRITERS_FOLDER = "_writers"
_HEARTBEAT_FILE = "heartbeat"
_DEADLINE_PREFIX = "deadline-"


class DeadlineError(TimeoutError):
    """Raised when a run exceeds its deadline. No changes were made after the deadline."""


class WriterLock:
    """A lease-based lock stored under the table location.

    A writer creates a lock folder and then checks for other active ones. If it finds any, it
    removes its own and retries with randomized backoff. This requires only list-after-write
    consistency, not atomic operations, so it also works on object stores. A killed writer stops
    sending heartbeats, and its lock is ignored once the lease expires. Each lock also records its
    writer's deadline, after which it is ignored even if a hung writer keeps renewing the lease.
    """

    def __init__(
        self,
        storage: Storage,
        deadline_seconds: float = SECONDS_PER_DAY,
        lease_seconds: float = 300,
        wait_seconds: float = 2 * SECONDS_PER_DAY,
    ) -> None:
        self._storage = storage
        self._deadline_seconds = deadline_seconds
        self._lease_seconds = lease_seconds
        self._wait_seconds = wait_seconds
        self._valid_until = self._deadline = 0.0
        self._held = ExitStack()

    def __enter__(self) -> Self:
        start_time = time.monotonic()
        while not self._try_acquire():
            elapsed = time.monotonic() - start_time
            if elapsed > self._wait_seconds:
                raise TimeoutError(f"another writer still holds {self._storage.root}")
            time.sleep(random.uniform(0, min(10, 0.2 + elapsed / 20)))
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._held.close()

    def check(self) -> None:
        """Raise if the deadline or lease has expired, since another writer may hold the lock."""
        if self.seconds_left() <= 0:
            deadline_text = f"its deadline of {self._deadline_seconds:g} s"
            raise DeadlineError(
                f"the change to {self._storage.root} is past {deadline_text}"
            )
        if time.monotonic() > self._valid_until:
            raise TimeoutError(f"the lease on {self._storage.root} has run out")

    def seconds_left(self) -> float:
        return self._deadline - time.monotonic()

    @contextmanager
    def cancelling_late_jobs(self) -> Iterator[None]:
        """Cancel Spark jobs started in this context that are still running at the deadline."""
        self.check()
        sc = self._storage.spark.sparkContext
        job_tag = unique_name("writer")
        cancel_timer = threading.Timer(
            self.seconds_left(), sc.cancelJobsWithTag, [job_tag]
        )
        sc.addJobTag(job_tag)
        cancel_timer.start()
        try:
            yield
        finally:
            cancel_timer.cancel()
            sc.removeJobTag(job_tag)
            self.check()

    def _try_acquire(self) -> bool:
        with ExitStack() as stack:
            self._deadline = time.monotonic() + self._deadline_seconds
            self._valid_until = time.monotonic() + self._lease_seconds
            lock_folder = stack.enter_context(
                TemporaryFolder(
                    self._storage.spark, self._storage.url(_WRITERS_FOLDER), "writer"
                )
            )
            lock_folder.touch(_HEARTBEAT_FILE)
            lock_folder.touch(f"{_DEADLINE_PREFIX}{self._deadline_seconds}")
            if self._others_are_live(lock_folder.name):
                return False
            released = threading.Event()
            heartbeat_thread = threading.Thread(
                target=self._renew, args=(lock_folder, released), daemon=True
            )
            heartbeat_thread.start()
            stack.callback(heartbeat_thread.join)
            stack.callback(released.set)
            self._held = stack.pop_all()
            return True

    def _others_are_live(self, own_writer_id: str) -> bool:
        """Check for other active writers, using only storage timestamps to avoid clock skew."""
        expiries_by_writer, now = defaultdict(list), 0.0
        for path, mtime in self._storage.modified_at(f"{_WRITERS_FOLDER}/*/*").items():
            _, writer_id, marker = path.split("/")
            if writer_id == own_writer_id:
                now = max(now, mtime)
            elif marker == _HEARTBEAT_FILE:
                expiries_by_writer[writer_id].append(mtime + self._lease_seconds)
            elif marker.startswith(_DEADLINE_PREFIX):
                expiries_by_writer[writer_id].append(
                    mtime + float(marker.removeprefix(_DEADLINE_PREFIX))
                )
        return any(now < min(expiries) for expiries in expiries_by_writer.values())

    def _renew(self, lock_folder: TemporaryFolder, released: threading.Event) -> None:
        while not released.wait(self._lease_seconds / 5):
            start_time = time.monotonic()
            try:
                lock_folder.touch(_HEARTBEAT_FILE)
            except Py4JError:
                _LOG.warning(
                    "could not renew the lease on %s", self._storage.root, exc_info=True
                )
                continue
            if time.monotonic() > self._valid_until:
                return
            self._valid_until = start_time + self._lease_seconds
