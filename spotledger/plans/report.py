"""Structured reporting of a run's operations, warnings and errors."""

from __future__ import annotations

import json
import logging
import traceback
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from spotledger.datatypes import STRING, fields, struct
from spotledger.operators.shape import create_local_df
from spotledger.storage.paths import SharedPath

logger = logging.getLogger("spotledger")

Metrics = Mapping[str, float | None]

_LOG_LEVELS = {
    "operation": logging.INFO,
    "warning": logging.WARNING,
    "error": logging.ERROR,
}


@dataclass(frozen=True)
class ReportEntry:
    """An ``operation``, ``warning`` or ``error`` entry for a step, lookup or check."""

    level: str
    subject: str
    message: str
    figures: Metrics = field(default_factory=dict)
    seconds: float | None = None
    traceback: str | None = None


class RunReport:
    """Collects and logs the entries of one run. Any error fails the run."""

    def __init__(self) -> None:
        self.entries: list[ReportEntry] = []

    @property
    def failed(self) -> bool:
        """Whether any error was recorded."""
        return any(entry.level == "error" for entry in self.entries)

    def raise_if_failed(self) -> None:
        """Raise a ``RuntimeError`` listing all errors, if there are any."""
        errors = [entry for entry in self.entries if entry.level == "error"]
        if errors:
            raise RuntimeError(
                "; ".join(f"{error.subject}: {error.message}" for error in errors)
            )

    def operation(
        self,
        subject: str,
        message: str,
        metrics: Metrics | None = None,
        seconds: float | None = None,
    ) -> None:
        """Record a successful operation."""
        self._add(
            ReportEntry("operation", subject, message, dict(metrics or {}), seconds)
        )

    def warning(
        self, subject: str, message: str, metrics: Metrics | None = None
    ) -> None:
        """Record an issue that needs review but does not fail the run."""
        self._add(ReportEntry("warning", subject, message, dict(metrics or {})))

    def error(self, subject: str, message: str, metrics: Metrics | None = None) -> None:
        """Record a failed check."""
        self._add(ReportEntry("error", subject, message, dict(metrics or {})))

    @contextmanager
    def catching(self, subject: str) -> Iterator[None]:
        """Suppress an exception raised in the block and record it as an error with a traceback."""
        try:
            yield
        except Exception as error:
            summary = f"{type(error).__name__}: {error}".partition("\n")[0]
            self._add(
                ReportEntry("error", subject, summary, traceback=traceback.format_exc())
            )

    def save(self, output_dir: SharedPath) -> SharedPath:
        """Write the report to a timestamped JSON file and return its path."""
        content = {
            "status": "failed" if self.failed else "success",
            **{
                f"{level}s": [
                    asdict(entry) for entry in self.entries if entry.level == level
                ]
                for level in _LOG_LEVELS
            },
        }
        path = output_dir / f"report-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}.json"
        path.create_text(json.dumps(content, indent=2))
        return path

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the entries as a DataFrame, with metrics serialized as JSON."""
        rows = [
            (
                entry.level,
                entry.subject,
                entry.message,
                json.dumps(entry.figures, sort_keys=True),
            )
            for entry in self.entries
        ]
        schema = struct(fields(STRING, "level subject message figures"))
        return create_local_df(spark, sorted(rows), schema)

    def _add(self, entry: ReportEntry) -> None:
        self.entries.append(entry)
        level = _LOG_LEVELS[entry.level]
        logger.log(
            level, "%s: %s %s", entry.subject, entry.message, entry.figures or ""
        )
