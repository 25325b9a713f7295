"""A log of small JSON state snapshots in a folder, where the latest is the current state."""

from __future__ import annotations

from dataclasses import dataclass

from cadreflow.sources.folders import Folder

# Last known length of each journal in this application, keyed by folder path.
_length_cache: dict[str, int] = {}


@dataclass(frozen=True)
class Journal:
    """A log of sequentially numbered files. All but the latest can safely be deleted.

    An application lists the folder once, then only checks whether the next entry exists.
    """

    folder: Folder

    def __len__(self) -> int:
        count = _length_cache.get(self.folder.path, 0)
        if not count or not self._entry(count - 1).exists():
            count = max((int(name[:10]) + 1 for name in self.folder.names()), default=0)
        while self._entry(count).exists():
            count += 1
        _length_cache[self.folder.path] = count
        return count

    def last(self):
        """Return the latest entry, or None if the journal is empty."""
        count = len(self)
        return self._entry(count - 1).read_json() if count else None

    def append(self, value: object, version: int | None = None) -> None:
        """Atomically append an entry. Fails if another writer has already written `version`."""
        version = len(self) if version is None else version
        self._entry(version).write_json(value)
        _length_cache[self.folder.path] = version + 1

    def _entry(self, version: int) -> Folder:
        return self.folder / f"{version:010d}.json"
