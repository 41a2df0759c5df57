"""A commit log of numbered, immutable table versions."""

import json
import logging
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from tillhouse.sources.folders import Folder, OwnedFolder

_log = logging.getLogger(__name__)

_MANIFEST_FILE = "_manifest.json"


class Version(NamedTuple):
    """A table version. Its ``manifest`` identifies the version folders that contain its data."""

    number: int
    name: str
    manifest: dict


class VersionLog:
    """Stages each write attempt in a new folder and commits it by writing a manifest.

    A job that fails mid-write therefore loses no data. Streams use the batch ID as the version
    number, which makes replays idempotent. Concurrent writers are not supported. Folders created by
    this instance are deleted once obsolete; folders from previous runs are retained.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._own_folders: dict[str, OwnedFolder] = {}

    def newest(self, before: int | None = None) -> Version:
        """Return the latest committed version, or an empty version numbered -1 if there is none."""
        names = self._folder.partition_values("version")
        attempts = [(int(name.partition("_")[0]), name) for name in names]
        for number, name in sorted(attempts, reverse=True):
            if before is None or number < before:
                manifest = self.place(name).read_note(_MANIFEST_FILE)
                if manifest is not None:
                    return Version(number, name, json.loads(manifest))
        return Version(-1, "", {})

    def place(self, name: str) -> Folder:
        """Return the folder for version ``name``."""
        return self._folder / f"version={name}"

    def begin(self, previous: Version, number: int | None) -> Version | None:
        """Stage version ``number`` (default: the next); return ``None`` if it is ``previous``."""
        number = previous.number + 1 if number is None else number
        if number < previous.number:
            raise ValueError(
                f"{self._folder.path} is already at version {previous.number}"
            )
        if number == previous.number:
            return None
        name = f"{number}_{uuid.uuid4().hex}"
        self._own_folders[name] = OwnedFolder.make(self.place(name))
        return Version(number, name, {})

    def commit(
        self, previous: Version, pending: Version, manifest: dict, in_use: Iterable[str]
    ) -> None:
        """Commit ``pending``. ``in_use`` lists the versions referenced by ``previous``."""
        if self.newest().name != previous.name:
            raise RuntimeError(
                f"another job changed {self._folder.path} meanwhile; run this again"
            )
        self.place(pending.name).write_note(
            _MANIFEST_FILE, json.dumps(manifest, sort_keys=True)
        )
        _log.info("wrote version %d of %s", pending.number, self._folder.path)
        # Also retain the previous snapshot, because a replay of this batch reads from it.
        for obsolete in self._own_folders.keys() - {
            pending.name,
            previous.name,
            *in_use,
        }:
            self._own_folders.pop(obsolete).remove()
