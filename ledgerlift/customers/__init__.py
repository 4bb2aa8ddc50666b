"""Jobs that maintain the customer dimension."""

from ledgerlift.customers.current import upsert_customers
from ledgerlift.customers.history import customer_history, point_in_time_enrichment
from ledgerlift.customers.merges import merged_customer_load, resolve_merged_customers
from ledgerlift.customers.tiers import rebuild_category_map

__all__ = [
    "customer_history",
    "merged_customer_load",
    "point_in_time_enrichment",
    "rebuild_category_map",
    "resolve_merged_customers",
    "upsert_customers",
]
