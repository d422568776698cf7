"""Every query against its DuckDB statement, on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from autolien.plans import jobs
import oracle_compare as oc

NAMES = sorted(f[:-4] for f in os.listdir(oc.SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    ok, msg = oc.compare(getattr(jobs, name)(spark, sf001), sf001, oc.sql_text(name))
    assert ok, msg


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd_dir, name):
    ok, msg = oc.compare(getattr(jobs, name)(spark, odd_dir), odd_dir, oc.sql_text(name))
    assert ok, msg
