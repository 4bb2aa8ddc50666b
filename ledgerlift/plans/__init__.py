"""The batch ETL job and its variants, from source extraction to target validation."""

from ledgerlift.plans.balancing import (
    balanced_file_layout,
    clustered_customer_export,
    hot_customer_keys,
    salt_customer_keys,
    skew_safe_customer_join,
)
from ledgerlift.plans.bookmarked import bookmark_incremental_load
from ledgerlift.plans.daily_reload import daily_partition_reload
from ledgerlift.plans.deduplicated import deduplicated_load
from ledgerlift.plans.drifting_files import schema_drift_ingest
from ledgerlift.plans.dry_run import batch_request_dry_run
from ledgerlift.plans.gated import quality_gated_load
from ledgerlift.plans.landed_files import landed_file_ingest
from ledgerlift.plans.mapped_sources import enrich_integer_keyed_orders
from ledgerlift.plans.quarantine import quarantine_load
from ledgerlift.plans.star_schema import star_schema_load
from ledgerlift.plans.steps import (
    active_customers,
    category_lookup,
    enrich_transactions,
    incremental_extract,
    quality_metrics,
    validity_flag,
)

__all__ = [
    "active_customers",
    "balanced_file_layout",
    "batch_request_dry_run",
    "bookmark_incremental_load",
    "category_lookup",
    "clustered_customer_export",
    "daily_partition_reload",
    "deduplicated_load",
    "enrich_integer_keyed_orders",
    "enrich_transactions",
    "hot_customer_keys",
    "incremental_extract",
    "landed_file_ingest",
    "quality_gated_load",
    "quality_metrics",
    "quarantine_load",
    "salt_customer_keys",
    "schema_drift_ingest",
    "skew_safe_customer_join",
    "star_schema_load",
    "validity_flag",
]
