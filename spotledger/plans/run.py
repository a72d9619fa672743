"""Run orchestration. A run applies steps to a warehouse, each updating one table in one commit."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from contextvars import Context, copy_context
from dataclasses import dataclass, field
from functools import partial
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spotledger.plans.report import RunReport
from spotledger.sources.inputs import Inputs
from spotledger.storage.paths import SharedPath
from spotledger.storage.scratch import scratch_scope, write_parquet
from spotledger.storage.warehouse import Snapshot, Table, Warehouse
from spotledger.storage.writes import observe_metrics

Item = TypeVar("Item")
Result = TypeVar("Result")

# Commit metadata key for the table version that the latest run started from.
_STARTED_FROM_KEY = "started_from"


@dataclass(frozen=True)
class Step:
    """A named table update: ``change`` takes the run and current snapshot and writes the next one.

    ``after`` lists the step's upstream dependencies.
    """

    name: str
    table: Table
    change: Callable[[Run, Snapshot], Snapshot]
    after: Sequence[Step] = ()


def step(table: Table, after: Sequence[Step] = ()) -> Callable[[Callable], Step]:
    """Return a decorator that declares a function as a step on ``table``."""
    return lambda func: Step(func.__name__, table, func, after)


@dataclass(frozen=True)
class Run:
    """A single pipeline execution that loads inputs into a warehouse.

    Each step commits the run ID together with its rows. To resume an interrupted run, restart it
    with the same ``run_id``. Committed steps are skipped unless one of their upstream dependencies
    has committed since.

    ``state_partitions`` sets the number of state store partitions when a stream first starts; it
    cannot be changed later. It defaults to the session's number of shuffle partitions.
    """

    inputs: Inputs
    warehouse: Warehouse
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    report: RunReport = field(default_factory=RunReport)
    state_partitions: int | None = None
    _shared: dict[tuple, tuple[Lock, list]] = field(default_factory=dict, repr=False)

    @property
    def spark(self) -> SparkSession:
        """The run's Spark session."""
        return self.warehouse.spark

    @property
    def report_folder(self) -> SharedPath:
        """The directory for this run's reports."""
        return self.warehouse.root / f"_reports/{self.run_id}"

    @property
    def quarantine_folder(self) -> SharedPath:
        """The directory for this run's rejected input, with one subdirectory per category."""
        return self.warehouse.root / f"_quarantine/{self.run_id}"

    def apply(self, step: Step) -> Snapshot:
        """Execute a step, unless this run already committed it, and return the table's snapshot."""
        return self._prepare(step)()

    def apply_in_order(self, steps: Sequence[Step], keep_going: bool = False) -> None:
        """Execute steps on different tables, writing concurrently and committing in order.

        With ``keep_going``, failed steps are recorded in the report and the others still commit.
        """
        with ThreadPoolExecutor(max(len(steps), 1)) as pool:
            futures = [
                pool.submit(self._in_session(self._prepare), step) for step in steps
            ]
            for step, future in zip(steps, futures):
                with self.report.catching(step.name) if keep_going else nullcontext():
                    commit = future.result()
                    commit()

    def has_committed(self, step: Step) -> bool:
        """Return whether this run has committed the step, including before a restart."""
        return (
            self.warehouse.open(step.table).marks.get(step.name, [None])[0]
            == self.run_id
        )

    def once(self, func: Callable[..., Result], *args: Hashable) -> Result:
        """Memoize a call across steps. Data it stages outlives the calling step's scratch scope."""
        lock, results = self._shared.setdefault((func, *args), (Lock(), []))
        with lock:
            if not results:
                results.append(Context().run(func, *args))
        return results[0]

    def state_before(self, snapshot: Snapshot) -> Snapshot:
        """Return the table snapshot that this run started from, even after a restart."""
        return self.warehouse.open(snapshot.table, self._first_version(snapshot))

    def together(self, *tasks: Callable[[], Any]) -> list[Any]:
        """Run tasks concurrently so that their Spark jobs share the cluster."""
        if len(tasks) <= 1:
            return [task() for task in tasks]
        with ThreadPoolExecutor(len(tasks)) as pool:
            futures = [pool.submit(self._in_session(task)) for task in tasks]
            return [future.result() for future in futures]

    def concurrently(
        self, func: Callable[[Item], Result], items: Iterable[Item]
    ) -> list[Result]:
        """Apply ``func`` to each item concurrently."""
        return self.together(*(partial(func, item) for item in items))

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Write rejected rows to quarantine and, if there are any, warn with the row count."""
        rejected_df, observation = observe_metrics(rejected_df, rows="count(*)")
        write_parquet(
            rejected_df, self.quarantine_folder / f"{name}/attempt={uuid.uuid4().hex}"
        )
        counts = observation.get
        if counts["rows"]:
            self.report.warning(name, "set aside in quarantine", counts)

    @contextmanager
    def setting_aside(self, name: str, rejected_df: DataFrame) -> Iterator[None]:
        """Quarantine rows in the background while the block runs; wait for the write on exit."""
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(self._in_session(self.quarantine), name, rejected_df)
            yield
            future.result()

    def save_report_if_failed(self) -> SharedPath | None:
        """Save the report of a failed run and return its path. Successful runs are only logged."""
        return self.report.save(self.report_folder) if self.report.failed else None

    def _prepare(self, step: Step) -> Callable[[], Snapshot]:
        """Write a step's data and return a callback that commits it."""
        snapshot = self.warehouse.open(step.table)
        upstream_markers = [
            self.warehouse.open(dep.table).marks.get(dep.name) for dep in step.after
        ]
        commit_marker = [self.run_id, *upstream_markers]
        if snapshot.marks.get(step.name) == commit_marker:
            self.report.operation(step.name, "skipped: committed before the restart")
            return lambda: snapshot
        start_time = time.monotonic()
        with scratch_scope(self.spark):
            pending = step.change(self, snapshot).marked(step.name, commit_marker)
        pending = pending.marked(
            _STARTED_FROM_KEY, {self.run_id: self._first_version(snapshot)}
        )
        elapsed_seconds = time.monotonic() - start_time

        def commit() -> Snapshot:
            committed = pending.commit()
            message = f"committed version {committed.version} of {step.table.name}"
            self.report.operation(step.name, message, committed.counts, elapsed_seconds)
            return committed

        return commit

    def _first_version(self, snapshot: Snapshot) -> int:
        return snapshot.marks.get(_STARTED_FROM_KEY, {}).get(
            self.run_id, snapshot.version
        )

    def _in_session(self, func: Callable[..., Result]) -> Callable[..., Result]:
        """Propagate the caller's job group, scheduler pool and scratch scope to another thread."""
        return inheritable_thread_target(self.spark)(partial(copy_context().run, func))
