"""Tests that every report with a reference SQL query returns the same columns, types and rows as DuckDB."""

import importlib
import pkgutil

import pytest

from fleetgauge import queries
from tests.support import assert_matches_sql


def _reports_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql"):
            report_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            for name, sql in vars(importlib.import_module(module_info.name)).items():
                if (
                    name.isupper()
                    and not name.startswith("_")
                    and hasattr(report_module, name.lower())
                ):
                    yield pytest.param(
                        getattr(report_module, name.lower()), sql, id=name.lower()
                    )


@pytest.mark.parametrize(("report", "sql"), list(_reports_with_sql()))
def test_report_matches_sql(spark, data_dir, report, sql):
    assert_matches_sql(report(spark, data_dir), data_dir, sql)
