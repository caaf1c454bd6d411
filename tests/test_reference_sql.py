"""Each batch job with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from adtally.plans import audits, deltas, hourly, kpis, trading
from adtally.plans.reference_sql import all_sql
from tests.frames import assert_same_rows

JOBS = {}
for module in (hourly, kpis, audits, deltas, trading):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
            JOBS[name] = fn

SQL = all_sql()
NAMES = sorted(n for n in SQL if n in JOBS)


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS), set(SQL) - set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(JOBS[name](spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables_match_reference_sql(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd), odd, SQL[name])
