import os
from datetime import date
from functools import cache

import pytest

from railtide.session import build_session
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "railtide-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose incorrect local time conversions.
            "spark.sql.session.timeZone": "Europe/Madrid",
            "spark.ui.showConsoleProgress": "false",
            # Small local tables list faster on the driver. Skip _SUCCESS markers: each file write spawns a process.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def lunar_date(spark):
    """Return a function that converts a date to Hijri (year, month, day, day of year) using the JVM calendar."""
    java_time = spark._jvm.java.time
    from_epoch_day = java_time.LocalDate.ofEpochDay
    to_hijri = getattr(java_time.chrono.HijrahDate, "from")
    formatter = java_time.format.DateTimeFormatter.ofPattern("y M d D")

    @cache
    def convert(day):
        if 1920 < day.year < 2080:
            gregorian_date = from_epoch_day(
                day.toordinal() - date(1970, 1, 1).toordinal()
            )
            parts = tuple(map(int, formatter.format(to_hijri(gregorian_date)).split()))
            if 1343 <= parts[0] <= 1500:
                return parts
        return (None,) * 4

    return convert
