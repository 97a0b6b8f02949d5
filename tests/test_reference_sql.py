"""Every query with reference SQL agrees with DuckDB on the small and the odd tables."""

import os

import pytest

from starcast.plans import catalog_queries, ingest_queries, model_queries, stream_queries
from starcast.plans.reference_sql import reference_sql
from tests.compare import compare, duckdb_result, spark_result

SQL = reference_sql()
MODULES = [catalog_queries, model_queries, ingest_queries, stream_queries]


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = spark_result(_query(name)(spark, data_dir))
    want = duckdb_result(data_dir, SQL[name])
    problems = compare(got, want, rel=1e-7)
    assert not problems, "\n".join(problems)
