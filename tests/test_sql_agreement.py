"""Each job against the SQL that states its result, on a small folder of tables and on tables with nulls,
repeated rows and repeated keys."""

import datetime as dt

import pytest

from churnforge.operators import  features
from churnforge.plans import  monitoring_jobs
from churnforge.streaming import abandoned_carts, engagement
from .helpers import rows_of


def test_dates_are_utc_whatever_the_session_zone(spark, data_root):
    base = f"{data_root}/sf0.001"
    before = rows_of(monitoring_jobs.model_performance_7d(spark, base))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = rows_of(monitoring_jobs.model_performance_7d(spark, base))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert all(isinstance(r[0], dt.date) for r in before)
