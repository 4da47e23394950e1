"""Every query that has a SQL statement of its result must agree with it.

The SQL constants live beside the query code as ``<NAME>_SQL``; the query is
the function ``<name>`` of the same module, called with its defaults.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import rollcall.plans
from tests.compare import assert_same


def _pairs():
    for mod_info in pkgutil.iter_modules(rollcall.plans.__path__):
        mod = importlib.import_module(f"rollcall.plans.{mod_info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(mod, attr), id=attr[: -len("_SQL")].lower())


@pytest.mark.parametrize("fn,sql", list(_pairs()))
def test_matches_sql(spark, sf_dir, fn, sql):
    assert_same(fn(spark, sf_dir), sql, sf_dir)
