"""Test each built-in query that has reference SQL against DuckDB's result for that SQL."""

import importlib
import pkgutil

import pytest

import tallyrec.plans
from tests.comparison import assert_matches_sql


def discover_sql_queries():
    for module in pkgutil.iter_modules(tallyrec.plans.__path__, "tallyrec.plans."):
        if module.name.endswith("_sql") and not module.name.endswith("common_sql"):
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module.name)).items():
                if name.isupper() and callable(
                    query := getattr(query_module, name.lower(), None)
                ):
                    yield pytest.param(query, sql, id=query.__name__)


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
