"""Raw inputs: declared schemas, loaders and the rules that turn change feeds into current rows."""

from churnforge.sources.raw import RAW_SCHEMAS, read_raw, read_tables
from churnforge.sources.purchases import current_purchases, distinct_rows

__all__ = ["RAW_SCHEMAS", "read_raw", "read_tables", "current_purchases", "distinct_rows"]
