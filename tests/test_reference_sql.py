"""Every exactly specified query agrees with its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from bodyledger import jobs
from bodyledger.reference_sql import reference_sql, sql_files
from comparison import compare, duck_connection

QUERIES = sorted(n for n in sql_files() if hasattr(jobs, n))


@pytest.fixture(scope="module")
def duck_small(small_root):
    return duck_connection(small_root)


@pytest.fixture(scope="module")
def duck_odd(odd_root):
    return duck_connection(odd_root)


def test_every_reference_sql_is_self_contained():
    for name in QUERIES:
        assert reference_sql(name).strip()


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_on_sample(spark, small_root, duck_small, name):
    only_spark, only_duck = compare(getattr(jobs, name)(spark, small_root), duck_small, name)
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_on_odd_rows(spark, odd_root, duck_odd, name):
    only_spark, only_duck = compare(getattr(jobs, name)(spark, odd_root), duck_odd, name)
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])
