import pytest
from odd_tables import write_tables

from seedcast.cli import get_table_jobs


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", get_table_jobs().values())
class TestEmptyTables:
    folder, shrink_limits = "empty_dir", False

    def test_empty_input_returns_no_rows(self, results, job):
        assert len(results[job].result()) == 0
