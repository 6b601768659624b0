import pytest

from railtide.catalogue import discover_jobs
from tests.awkward import write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    (folder / "inbox").mkdir()
    return write_tables(folder, {})


@pytest.mark.parametrize("name", discover_jobs())
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert discover_jobs()[name](spark, empty_dir).collect() == []
