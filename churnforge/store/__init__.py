"""Keyed feature tables on Parquet: create, describe, merge, compact, publish."""

from churnforge.store.tables import FeatureStore, KeyViolation

__all__ = ["FeatureStore", "KeyViolation"]
