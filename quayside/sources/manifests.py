"""Append-only log of numbered manifests, where the latest defines the table's current state."""

from __future__ import annotations

import json
from bisect import bisect_left

from quayside.sources.filesystem import Folder


class ManifestLog:
    """A sequence of JSON manifests in a table's directory. Supports one writer at a time.

    Files belong to the table only if a manifest references them, so appending a manifest is an
    atomic commit. The latest one is found by exponential search, avoiding a directory listing.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def __len__(self) -> int:
        def is_missing(number: int) -> bool:
            return not self._folder.has(_manifest_path(number))

        bound = 1
        while not is_missing(bound - 1):
            bound *= 2
        return bisect_left(range(bound - 1), True, lo=bound // 2, key=is_missing)

    def __getitem__(self, number: int) -> dict:
        return json.loads(self._folder.read_text(_manifest_path(number)))

    def last(self) -> dict | None:
        """Return the latest manifest, or None if the log is empty."""
        return self[count - 1] if (count := len(self)) else None

    def append(self, manifest: dict) -> None:
        """Commit a new manifest."""
        self._folder.publish_text(_manifest_path(len(self)), json.dumps(manifest))


def _manifest_path(number: int) -> str:
    return f"_manifests/{number}.json"
