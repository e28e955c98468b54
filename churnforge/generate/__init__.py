"""Seeded test-table generators that run as Spark jobs.

Rows come from ``spark.range`` and per-key random draws (see :mod:`churnforge.functions.keyed_random`), so the
same seed gives the same rows on any cluster layout, and a generator scales by adding partitions.
"""
