"""Every query that has reference SQL returns the same multiset of rows as DuckDB.

Runs on the smallest scale and on the odd tables, whose nulls, repeated rows
and repeated keys exercise the edge cases.
"""

from __future__ import annotations

import pytest

from filingweave import tasks
from filingweave.plans.analytics_sql import ANALYTICS_QUERY_SQL
from filingweave.plans.jobs_sql import JOB_QUERY_SQL
from filingweave.plans.network_sql import NETWORK_QUERY_SQL
from filingweave.plans.officers_sql import OFFICER_QUERY_SQL
from filingweave.plans.sql_checks import QUERY_SQL as BUILD_SQL
from filingweave.plans.stored_sql import STORED_QUERY_SQL
from support import assert_same, duck, rows

QUERY_SQL = {**BUILD_SQL, **STORED_QUERY_SQL, **ANALYTICS_QUERY_SQL, **NETWORK_QUERY_SQL, **OFFICER_QUERY_SQL}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = rows(getattr(tasks, name)(spark, data_dir))
    assert_same(got, duck(data_dir, QUERY_SQL[name]), f"{name} on {folder}")


@pytest.mark.parametrize("name", sorted(JOB_QUERY_SQL))
def test_job_summary_matches_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    got = rows(getattr(tasks, name)(spark, data_dir))
    assert_same(got, duck(data_dir, JOB_QUERY_SQL[name]), name)
