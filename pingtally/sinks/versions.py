"""Atomic replacement of a table or its parts, so readers never see missing or partial data."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pingtally.sinks.files import Folder, OwnedFolder

WHOLE_REPORT = ("whole",)
_COMMITTED, _SHARES = "_COMMITTED", "_shares"


class Share(NamedTuple):
    """An active version's path, the table ``parts`` it serves, and its commit metadata."""

    path: str
    parts: list[str]
    notes: dict


class TableVersions:
    """Manages numbered version directories such as ``v00000007``. The latest commit is current.

    A failed write leaves the previous version readable, and running queries keep their files when
    the table is replaced. Before the first commit the table is at version 0, which starts empty.
    If the table has several named ``parts``, a version may replace a subset of them. The remaining
    parts are still served from earlier versions, whose files are left unchanged.
    """

    def __init__(self, folder: Folder, parts: Sequence[str] = WHOLE_REPORT):
        self._folder = folder
        self._parts = list(parts)
        self._written: list[OwnedFolder] = []

    def current(self) -> str:
        """Return the path of the latest committed version."""
        return self._folder.join(self._current_name())

    def notes(self) -> dict:
        """Return the metadata of the latest committed version."""
        return self.shares()[-1].notes

    def shares(self) -> list[Share]:
        """Return the active versions, oldest first."""
        active_versions = []
        for name, parts in self._parts_by_name().items():
            metadata = {
                key: value
                for key, value in self._commit(name).items()
                if key != _SHARES
            }
            active_versions.append(Share(self._folder.join(name), parts, metadata))
        return active_versions

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, safe to delete once no query reads them."""
        active = self._parts_by_name()
        return [
            self._folder.join(n)
            for n in self._names()
            if n < max(active) and n not in active
        ]

    @contextmanager
    def replacement(
        self, parts: Sequence[str] | None = None, **metadata
    ) -> Iterator[str]:
        """Yield a new version directory and commit it with ``metadata`` if the block succeeds.

        The new version replaces ``parts``, or the whole table by default.
        """
        name = _name(max((int(name[1:]) for name in self._names()), default=0) + 1)
        version = self._folder.make(name)
        try:
            yield version.path
        except Exception:
            version.remove()
            raise
        replaced = list(parts or self._parts)
        previous = self._parts_by_name()
        remaining = {
            old: [p for p in old_parts if p not in replaced]
            for old, old_parts in previous.items()
        }
        retained = {
            old: old_parts
            for old, old_parts in remaining.items()
            if old_parts and self._folder.has(old)
        }
        commit = {**metadata, _SHARES: retained | {name: replaced}}
        self._folder.write_text(f"{name}/{_COMMITTED}", json.dumps(commit))

        # A stream replaces its table on every trigger, so clean up versions this instance wrote.
        # Keep those active just before this commit, as a view or running query may still use them.
        for old in [
            old for old in self._written if old.path.rpartition("/")[2] not in previous
        ]:
            self._written.remove(old)
            old.remove()
        self._written.append(version)

    def _parts_by_name(self) -> dict[str, list[str]]:
        current = self._current_name()
        return self._commit(current).get(_SHARES, {current: self._parts})

    def _commit(self, name: str) -> dict:
        commit_file = f"{name}/{_COMMITTED}"
        return (
            json.loads(self._folder.read_text(commit_file))
            if self._folder.has(commit_file)
            else {}
        )

    def _names(self) -> list[str]:
        return self._folder.find("v" + "[0-9]" * 8)

    def _current_name(self) -> str:
        committed = (
            n for n in reversed(self._names()) if self._folder.has(f"{n}/{_COMMITTED}")
        )
        return next(committed, _name(0))


def _name(version: int) -> str:
    return f"v{version:08d}"
