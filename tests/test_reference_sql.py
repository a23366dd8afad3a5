"""Every report with a fixed result equals its reference SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from ledgerlake import jobs
from ledgerlake.plans import reference_sql
from tests.compare import diff, duckdb_rows

NAMES = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(reference_sql)
    if n.endswith("_SQL") and not n.startswith("_") and n not in ("LAYERS_SQL", "PRE_CONFORM_SQL")
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = duckdb_rows(reference_sql.reference_sql(name), folder)
    assert diff(df.columns, rows, cols, ref) == []
