"""Atomic publishing: write a new versioned directory, then add a commit marker.

Readers only see committed directories, so a job that fails mid-write leaves the previous version current.
"""

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from tillroll.storage.location import Location

PUBLISH_MARKER = "_PUBLISHED"
RETAINED_VERSIONS = 3


class Layer(NamedTuple):
    """A directory with the merged changes of versions ``first`` to ``last``; a full snapshot if ``first`` is 0."""

    first: int
    last: int
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.first:08d}-{self.last:08d}-{self.attempt}"


class VersionStore:
    """Manages the published versions of one table or model, retaining the last ``keep``.

    Assumes a single writer at a time.
    """

    def __init__(self, location: Location, keep: int = RETAINED_VERSIONS):
        self.folder = location
        self.keep = keep
        self._written_here: set[Layer] = set()

    def path(self, layer: Layer) -> str:
        return str(self.folder / layer.name)

    def in_force(self, before: int | None = None) -> list[Layer]:
        """Return the layers of the latest version, or of the latest one preceding ``before``, oldest first."""
        return _resolve_layer_chain(self._published(), before)

    def next_number(self) -> int:
        return max((layer.last + 1 for layer in self._published()), default=0)

    def latest_path(self) -> str | None:
        """Return the latest layer's path, or None if nothing is published. Only for stores of full snapshots."""
        layers = self.in_force()
        return self.path(layers[-1]) if layers else None

    def publish(
        self, write_fn: Callable[[str], None], first: int = 0, last: int | None = None
    ) -> None:
        """Write a new layer with ``write_fn`` and commit it, by default as a full snapshot at the next version."""
        layer = Layer(
            first, self.next_number() if last is None else last, uuid.uuid4().hex[:8]
        )
        try:
            write_fn(self.path(layer))
        except BaseException:
            (self.folder / layer.name).remove()
            raise
        (self.folder / layer.name / PUBLISH_MARKER).write_text("")
        self._written_here.add(layer)
        if len(self._written_here) > self.keep:
            self._drop_own_superseded()

    def superseded(self) -> list[Layer]:
        """Return layers that no retained version needs, including aborted writes of versions since published."""
        published = self._published()
        retained = sorted({layer.last for layer in published})[-self.keep :]
        needed = {
            layer
            for version in retained
            for layer in _resolve_layer_chain(published, before=version + 1)
        }
        # A newly compacted batch is still being read by the write that triggered the compaction.
        needed |= {layer for layer in published if layer.last in retained}
        return sorted(
            layer
            for layer in set(self._layers("*")) - needed
            if layer.last <= max(retained, default=-1)
        )

    def _published(self) -> list[Layer]:
        return self._layers(f"*/{PUBLISH_MARKER}")

    def _layers(self, pattern: str) -> list[Layer]:
        matches = (
            re.fullmatch(r"(\d+)-(\d+)-(\w+)", name)
            for name, *_ in self.folder.find(pattern)
        )
        return [
            Layer(int(match[1]), int(match[2]), match[3]) for match in matches if match
        ]

    def _drop_own_superseded(self) -> None:
        """Delete only the superseded layers this instance wrote, so a long-running stream does not fill the disk."""
        for layer in self._written_here.intersection(self.superseded()):
            (self.folder / layer.name).remove()
            self._written_here.remove(layer)


def _resolve_layer_chain(layers: list[Layer], before: int | None) -> list[Layer]:
    """Resolve a snapshot's layers backwards from the latest version, choosing the widest range at each step."""
    chain = []
    for layer in sorted(layers, key=lambda layer: (-layer.last, layer.first)):
        if before is None or layer.last < before:
            chain.insert(0, layer)
            before = layer.first
    return chain
