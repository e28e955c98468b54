"""Approximate reports against exact answers and their stated error bounds."""

import math

from churnforge.plans import monitoring_jobs
from churnforge.sources.raw import read_raw


def test_latency_percentiles_are_group_values_near_the_rank(spark, data_root):
    base = f"{data_root}/odd"
    got = monitoring_jobs.approx_latency_percentiles(spark, base).collect()
    groups = {}
    for r in read_raw(spark, base, "prediction_log").select("endpoint", "request_ts", "latency_ms").collect():
        groups.setdefault((r.endpoint, r.request_ts.date()), []).append(r.latency_ms)
    assert len(got) == len(groups)
    for row in got:
        values = sorted(groups[(row.endpoint, row.request_date)])
        assert row.requests == len(values)
        slack = max(1, math.floor(0.01 * len(values)))
        for q, v in ((0.5, row.p50_latency_ms), (0.95, row.p95_latency_ms), (0.99, row.p99_latency_ms)):
            target = math.ceil(q * len(values))
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_distinct_visitors_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {r.event_date: r for r in monitoring_jobs.approx_distinct_visitors(spark, base).collect()}
    exact = {}
    for r in read_raw(spark, base, "web_events").select("event_ts", "customer_id", "session_id").collect():
        e = exact.setdefault(r.event_ts.date(), [0, set(), set()])
        e[0] += 1
        if r.customer_id is not None:
            e[1].add(r.customer_id)
        if r.session_id is not None:
            e[2].add(r.session_id)
    assert set(got) == set(exact)
    for day, (events, customers, sessions) in exact.items():
        row = got[day]
        assert row.events == events
        for estimate, truth in ((row.approx_customers, len(customers)), (row.approx_sessions, len(sessions))):
            if truth < 100:
                assert estimate == truth
            else:
                assert abs(estimate - truth) <= 0.05 * truth
