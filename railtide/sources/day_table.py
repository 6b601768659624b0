"""A Parquet table that is partitioned by day and updated by replacing whole partitions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railtide.sources.folders import list_partition_values
from railtide.sources.versions import VersionStore


class DayPartitionedTable:
    """A table stored as ``version=N/day=D``. Each version's metadata maps every day to the version that holds it."""

    def __init__(self, spark: SparkSession, path: str, day_column: str):
        self.spark = spark
        self.day_column = day_column
        self.versions = VersionStore(spark, path)

    def replace_days(
        self, rows: DataFrame, days: Collection[date] = (), **metadata
    ) -> None:
        """Replace the day partitions present in ``rows`` and clear any others listed in ``days``.

        The update is atomic across partitions. Files in other partitions are not modified.
        """
        previous = (
            self.versions.current().note if self.versions.exist() else {"days": {}}
        )
        cleared_days = set(map(date.isoformat, days))
        with self.versions.create(
            schema=rows.schema.jsonValue(), **metadata
        ) as version:
            # Rebalancing produces few files per partition while still splitting a large one across tasks.
            rebalanced_df = rows.withColumn("day", F.to_date(self.day_column)).hint(
                "rebalance", "day"
            )
            rebalanced_df.write.partitionBy("day").parquet(version.folder)
            retained_days = {
                day: number
                for day, number in previous["days"].items()
                if day not in cleared_days
            }
            written_days = dict.fromkeys(
                list_partition_values(self.spark, version.folder, "day"), version.number
            )
            version.note.update(
                days=retained_days | written_days,
                first_version=previous.get("first_version", version.number),
            )

    def read(
        self, days: Collection[date] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the given days (all by default) at the current version, or at version ``as_of``."""
        metadata = (
            self.versions.current() if as_of is None else self.versions.get(as_of)
        ).note
        selected_days = (
            metadata["days"].keys()
            if days is None
            else metadata["days"].keys() & map(date.isoformat, days)
        )
        paths = (
            f"{self.versions.folder(metadata['days'][day])}/day={day}"
            for day in sorted(selected_days)
        )
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            *paths
        )

    def read_original(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days (all by default) as of the table's first version."""
        return self.read(days, as_of=self.versions.current().note["first_version"])

    def days_replaced(self, after: int | None) -> set[date]:
        """Return the days that changed since version ``after``, or all days if it is None."""
        previous_days = self.versions.get(after).note["days"] if after else {}
        changed = previous_days.items() ^ self.versions.current().note["days"].items()
        return {date.fromisoformat(day) for day, _ in changed}

    def expired_folders(self, still_needed: Collection[int] = ()) -> list[str]:
        """Return the partition paths not referenced by the current version or any version in ``still_needed``."""
        retained_versions = [
            self.versions.current(),
            *map(self.versions.get, still_needed),
        ]
        all_partitions = {
            item
            for version in self.versions.newest_first()
            for item in version.note["days"].items()
        }
        unreferenced = all_partitions.difference(
            *(version.note["days"].items() for version in retained_versions)
        )
        return [
            f"{self.versions.folder(number)}/day={day}"
            for day, number in sorted(unreferenced)
        ]
