"""Maintenance jobs that modify previously loaded tables."""

from ledgerlift.maintenance.corrections import merge_transaction_corrections
from ledgerlift.maintenance.erasure import erase_deleted_customers
from ledgerlift.maintenance.holding import late_customer_replay
from ledgerlift.maintenance.repair import repair_stale_days
from ledgerlift.maintenance.summary import incremental_summary_refresh

__all__ = [
    "erase_deleted_customers",
    "incremental_summary_refresh",
    "late_customer_replay",
    "merge_transaction_corrections",
    "repair_stale_days",
]
