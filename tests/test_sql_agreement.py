"""Check that every job with a reference SQL query returns the same rows as that query."""

import importlib

import pytest
from support import assert_same_rows, run_sql

JOB_SQL_CASES = [
    pytest.param(job, getattr(sql_module, name.upper()), id=name)
    for module_name in (
        "genotypes",
        "traits",
        "datasets",
        "prediction",
        "evaluation",
        "logs",
        "streams",
    )
    for sql_module in [importlib.import_module(f"seedcast.plans.{module_name}_sql")]
    for name, job in vars(
        importlib.import_module(f"seedcast.plans.{module_name}")
    ).items()
    if callable(job) and hasattr(sql_module, name.upper())
]


class SqlAgreementBase:
    shrink_limits = False

    def test_job_matches_reference_sql(self, results, class_dir, job, sql):
        expected = run_sql(sql, class_dir)
        assert len(expected) or self.folder != "odd_dir"
        assert_same_rows(results[job].result(), expected)


@pytest.mark.parametrize(("job", "sql"), JOB_SQL_CASES)
class TestProgrammeTables(SqlAgreementBase):
    folder = "small_dir"


@pytest.mark.parametrize(("job", "sql"), JOB_SQL_CASES)
class TestEdgeCasesOnLargeInputCodePaths(SqlAgreementBase):
    folder, shrink_limits = "odd_dir", True


@pytest.mark.parametrize(
    ("job", "sql"),
    [case for case in JOB_SQL_CASES if case.values[0].__module__.endswith("genotypes")],
)
class TestEdgeCasesWithBroadcastIndex(SqlAgreementBase):
    folder = "odd_dir"
