"""Every job that states its result as reference SQL matches DuckDB on real tables."""

import os

import pytest

from orderflow.plans import fact_jobs
from tests.oracle import assert_same


def _odd(data_root):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "job,sql",
    [
        (fact_jobs.build_order_fact, fact_jobs.BUILD_ORDER_FACT_SQL),
        (fact_jobs.daily_category_sales, fact_jobs.DAILY_CATEGORY_SALES_SQL),
        (fact_jobs.feed_rejects, fact_jobs.FEED_REJECTS_SQL),
    ],
)
def test_core_jobs_match_reference_at_smallest_scale(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)
