"""Every named query runs on tables with the right columns and no rows."""

import inspect
import os

import pytest

from starcast.plans import catalog_queries, ingest_queries, model_queries, stream_queries
from starcast.plans.study import CatalogStudy

TABLES = ["app_listings", "listing_lines", "export_files", "app_reviews"]


def _queries():
    out = []
    for module in (catalog_queries, model_queries, ingest_queries, stream_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(p.default is not p.empty for p in params[2:]):
                out.append(fn)
    return out


@pytest.fixture(scope="module")
def empty_dir(spark, data_root, scratch):
    folder = os.path.join(scratch, "empty")
    for t in TABLES:
        spark.read.parquet(os.path.join(data_root, "odd", f"{t}.parquet")).limit(0).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


def test_queries_on_empty_tables(spark, empty_dir):
    names = []
    for fn in _queries():
        CatalogStudy.forget()
        df = fn(spark, empty_dir)
        assert df.count() >= 0
        names.append(fn.__name__)
    assert len(names) >= 60
