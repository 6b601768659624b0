"""Versioned output directories that become visible to readers only once committed.

Parquet files cannot be replaced atomically, so jobs never overwrite. Each write goes to the next
``version=N`` directory and is committed by a metadata file; readers ignore directories without one.
An interrupted job leaves the previous state intact. Only one job may write to a path at a time.
"""

import json
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from railtide.sources.folders import resolve_hadoop_path, list_partition_values

METADATA_FILE = "_note.json"


class Version(NamedTuple):
    number: int
    folder: str
    note: dict


class VersionStore:
    """Manages the version directories under a base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folder(self, number: int) -> str:
        return f"{self.path}/version={number}"

    def get(self, number: int) -> Version | None:
        """Return the given version, or None if it has not been committed."""
        fs, metadata_path = resolve_hadoop_path(
            self.spark, f"{self.folder(number)}/{METADATA_FILE}"
        )
        if not fs.exists(metadata_path):
            return None
        with closing(fs.open(metadata_path)) as stream:
            return Version(
                number, self.folder(number), json.loads(stream.readAllBytes())
            )

    def newest_first(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first. Metadata files are read lazily."""
        return filter(None, map(self.get, sorted(self._numbers(), reverse=True)))

    def exist(self) -> bool:
        """Return whether any version has been committed."""
        return any(self.newest_first())

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        for version in self.newest_first():
            return version
        raise FileNotFoundError(f"Nothing has been written under {self.path}")

    @contextmanager
    def create(self, **metadata) -> Iterator[Version]:
        """Yield the next version to write to, and commit it if the block exits without error."""
        number = max(self._numbers(), default=0) + 1
        version = Version(number, self.folder(number), metadata)
        yield version
        fs, metadata_path = resolve_hadoop_path(
            self.spark, f"{version.folder}/{METADATA_FILE}"
        )
        temp_path = metadata_path.suffix(".draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(version.note).encode())
        if not fs.rename(temp_path, metadata_path):
            raise OSError(f"Could not finish {version.folder}")

    def _numbers(self) -> list[int]:
        return [
            int(value)
            for value in list_partition_values(self.spark, self.path, "version")
        ]
