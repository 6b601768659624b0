"""A merge-on-read Parquet table with one current row per key. Upserts write only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtide.operators.duplicates import deduplicate_keep_last
from railtide.sources.versions import Version, VersionStore


class UpsertTable:
    """A keyed table where each upsert creates a version and reads return the latest row per key.

    Upserts are idempotent, so micro-batches can be replayed safely. When there are more than
    ``compact_after`` live versions, they are compacted into one to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 100,
    ):
        self.spark = spark
        self.keys = keys
        self.compact_after = compact_after
        self.versions = VersionStore(spark, path)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return the written copy."""
        written_df = self._write(rows, whole=False)
        if len(self._live_versions()) > self.compact_after:
            self._write(self.read(), whole=True)
        return written_df

    def read(self) -> DataFrame:
        """Return the latest row per key. Filters on key columns are pushed down to the Parquet scan."""
        live_versions = self._live_versions()
        if not live_versions:
            raise FileNotFoundError(
                f"No table has been written under {self.versions.path}"
            )
        reader = self.spark.read.schema(
            StructType.fromJson(live_versions[0].note["schema"])
        )
        if len(live_versions) == 1:
            return reader.parquet(live_versions[0].folder)
        rows = reader.option("basePath", self.versions.path).parquet(
            *(v.folder for v in live_versions)
        )
        return deduplicate_keep_last(rows, self.keys, ["version"]).drop("version")

    def expired_folders(self) -> list[str]:
        """Return the paths of versions superseded by compaction."""
        oldest_live = self._live_versions()[-1].number
        return [
            version.folder
            for version in self.versions.newest_first()
            if version.number < oldest_live
        ]

    def _write(self, rows: DataFrame, whole: bool) -> DataFrame:
        with self.versions.create(
            schema=rows.schema.jsonValue(), whole=whole
        ) as version:
            rows.write.parquet(version.folder)
        return self.spark.read.schema(rows.schema).parquet(version.folder)

    def _live_versions(self) -> list[Version]:
        live_versions = []
        for version in self.versions.newest_first():
            live_versions.append(version)
            if version.note["whole"]:
                break
        return live_versions
