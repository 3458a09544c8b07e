"""Each job with reference SQL beside it gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from starload.plans import deliveries, directory, quality, star_queries
from tests.compare import assert_same_bag, duckdb_result

SQL_DIR = Path(__file__).resolve().parents[1] / "starload" / "plans" / "sql"
MODULES = (quality, directory, star_queries, deliveries,)


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    expected = duckdb_result(folder, (SQL_DIR / f"{name}.sql").read_text())
    assert_same_bag(job(name)(spark, folder), expected)


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    folder = str(Path(data_dir) / "odd")
    if not Path(folder).exists():
        pytest.skip("no odd tables")
    expected = duckdb_result(folder, (SQL_DIR / f"{name}.sql").read_text())
    assert_same_bag(job(name)(spark, folder), expected)
