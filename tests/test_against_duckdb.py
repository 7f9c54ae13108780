"""Every query with a fixed answer equals its DuckDB statement."""

import duckdb
import pytest

from trendlens.plans import duckdb_sql, queries

from .compare import assert_same_rows
from .conftest import data_dir

TABLES = ["trending_raw", "api_requests", "saved_forecasts", "trending_files"]


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(duckdb_sql.BY_QUERY))
def test_query_matches_sql(spark, name, folder):
    root = data_dir(folder)
    got = getattr(queries, name)(spark, root)
    expected = _duck(root).execute(duckdb_sql.BY_QUERY[name])
    cols = [d[0] for d in expected.description]
    assert got.columns == cols
    assert_same_rows([tuple(r) for r in got.collect()], expected.fetchall())
