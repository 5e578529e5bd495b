"""Commit log that records which data files make up each version of a keyed table."""

from __future__ import annotations

import json
from contextlib import suppress
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tallyworth.sinks.small_files import SmallFileStore

_LATEST_POINTER_FILE = "newest"


@dataclass(frozen=True)
class Layer:
    """Metadata for a Parquet directory: partitions, byte size and whether it replaces old rows."""

    folder: str
    partitions: list[int]
    size: int
    replaces: bool


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    Attributes:
        version: Monotonically increasing version number.
        buckets: Number of hash partitions, fixed at table creation.
        layers: Data directories that make up the table, oldest first.
        note: Writer-supplied commit metadata, such as which inputs were processed.
    """

    version: int
    buckets: int
    layers: list[Layer]
    note: dict


class CommitLog:
    """A log with one file per commit and a latest-version pointer to avoid directory listings."""

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._files = SmallFileStore(spark, log_dir)

    def last(self, up_to: int | None = None) -> Commit | None:
        """Return the latest commit, optionally at or before version `up_to`."""
        for version in self._pointer() if up_to is None else [up_to]:
            if self._files.exists(_file_name(version)):
                return self._read(_file_name(version))
        file_name = self._files.last_name(
            "*.json", None if up_to is None else _file_name(up_to)
        )
        return self._read(file_name) if file_name else None

    def publish(self, commit: Commit, previous: Commit) -> None:
        """Publish a commit. The pointer lists both versions so it stays valid after a crash."""
        self._files.rewrite(
            _LATEST_POINTER_FILE, json.dumps([commit.version, previous.version])
        )
        self._files.publish(_file_name(commit.version), json.dumps(asdict(commit)))

    def _pointer(self) -> list[int]:
        """Return candidate latest versions, or [] if the pointer is missing or incomplete."""
        with suppress(Py4JJavaError, ValueError):
            if self._files.exists(_LATEST_POINTER_FILE):
                return json.loads(self._files.read(_LATEST_POINTER_FILE))
        return []

    def _read(self, file_name: str) -> Commit:
        payload = json.loads(self._files.read(file_name))
        return Commit(
            **payload | {"layers": [Layer(**layer) for layer in payload["layers"]]}
        )


def _file_name(version: int) -> str:
    return f"{version:012}.json"
