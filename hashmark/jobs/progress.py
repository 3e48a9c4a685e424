"""Progress tracking that lets a restarted run skip completed steps."""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from hashmark.sources.store import Store


def compute_fingerprint(**inputs: object) -> str:
    """Serialize a step's inputs and settings to a deterministic string for comparison."""
    return json.dumps(inputs, sort_keys=True, default=sorted)


class ProgressTracker:
    """Tracks completed steps for one type of run, using one marker file per step in the store.

    A marker file holds the fingerprint the step ran with. It is cleared before the step starts and
    written after the output is committed, so partial output is never treated as complete.
    """

    def __init__(self, store: Store, run_name: str):
        self._files = store.files
        self._folder = f"{store.root}/_progress/{run_name}"

    def finished_with(self, step: object) -> str | None:
        """Return the fingerprint the step last completed with, or None if it is incomplete."""
        return self._files.read_text(f"{self._folder}/{step}") or None

    def reopen(self, step: object) -> None:
        self._files.write_text(f"{self._folder}/{step}", "")

    @contextmanager
    def working_on(self, fingerprints: Mapping[object, str]) -> Iterator[None]:
        """Mark the steps incomplete on entry and record their fingerprints on success."""
        for step in fingerprints:
            self.reopen(step)
        yield
        for step, fingerprint in fingerprints.items():
            self._files.write_text(f"{self._folder}/{step}", fingerprint)
