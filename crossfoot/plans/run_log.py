"""Persistent event log for a migration run, stored as one small JSON file per event."""

import json
import threading
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import SparkSession

from crossfoot.sources.folders import Folder

# Marks the start of each attempt.
START_EVENT = "start"


@dataclass(frozen=True)
class RunLogEntry:
    """A logged event, such as a stage completing. `facts` holds the metadata that later stages and attempts need."""

    attempt: int
    event: str
    facts: dict[str, Any]
    error: str | None


class RunLog:
    """Append-only log of one run, with entries ordered oldest first."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._adding = threading.Lock()
        entry_files = [name for name in self._folder.names() if name.endswith(".json")]
        self.entries = [
            RunLogEntry(**json.loads(self._folder.read_note(name)))
            for name in entry_files
        ]

    def add(
        self,
        event: str,
        metadata: dict[str, Any] | None = None,
        error: str | None = None,
    ) -> None:
        """Record an event for the current attempt. `START_EVENT` begins a new attempt."""
        with self._adding:
            attempt = [*(entry.event for entry in self.entries), event].count(
                START_EVENT
            )
            entry = RunLogEntry(attempt, event, metadata or {}, error)
            self._folder.write_note(
                f"{len(self.entries) + 1:06d}.json", json.dumps(asdict(entry), indent=2)
            )
            self.entries.append(entry)

    def latest(self, event: str) -> RunLogEntry | None:
        """Return the latest entry for `event`, or None if there is none."""
        return next(
            (entry for entry in reversed(self.entries) if entry.event == event), None
        )

    def has_finished(self, stage: str) -> bool:
        """Return whether the stage's latest entry shows that it completed successfully."""
        entry = self.latest(stage)
        return entry is not None and entry.error is None
