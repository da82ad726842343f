"""Test every exact query against its reference SQL."""

from __future__ import annotations

import pkgutil
from importlib import import_module

import pytest

from hailhouse import plans
from hailhouse.plans.expected import load_expected_sql, list_reference_queries
from tests.compare import assert_matches_sql

_MODULES = [
    import_module(f"{plans.__name__}.{module.name}")
    for module in pkgutil.iter_modules(plans.__path__)
]


def get_query(name: str):
    (query,) = {getattr(module, name) for module in _MODULES if hasattr(module, name)}
    return query


@pytest.mark.parametrize("name", list_reference_queries())
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        get_query(name)(spark, data_dir), load_expected_sql(name), data_dir
    )
