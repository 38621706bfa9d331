"""Every query with reference SQL equals it on the small and the dirty tables."""

import importlib
import os

import pytest

from tests.oracle import compare, duckdb_over

MODULES = ["demographic", "enrolment", "biometric", "profile", "forecast", "jobs", "streams", "quality", "directory", "trends"]
SKIP: set[str] = set()


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"enumera.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, name) and callable(getattr(mod, name)) and name not in SKIP:
                    yield pytest.param(m, name, id=f"{m}.{name}")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duckdb_over(path)


@pytest.mark.parametrize("module,name", list(_cases()))
def test_query_matches_reference_sql(spark, folder, module, name):
    path, con = folder
    mod = importlib.import_module(f"enumera.plans.{module}")
    result = compare(getattr(mod, name)(spark, path), con, getattr(mod, name.upper() + "_SQL"))
    assert result is None, result
