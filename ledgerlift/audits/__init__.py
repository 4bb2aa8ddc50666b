"""Jobs that audit the source data and the load output."""

from ledgerlift.audits.arrivals import late_arrival_report, load_volume_anomalies
from ledgerlift.audits.drift import amount_drift
from ledgerlift.audits.join_losses import (
    duplicate_customer_fanout,
    load_row_accounting,
    unmatched_customer_ids,
)
from ledgerlift.audits.profile import source_column_profile
from ledgerlift.audits.reconciliation import diff_between_runs, reconcile_daily_totals
from ledgerlift.audits.redeliveries import redelivered_transactions
from ledgerlift.audits.sampling import stratified_audit_sample
from ledgerlift.audits.suspicious import amount_outliers, double_charge_suspects

__all__ = [
    "amount_drift",
    "amount_outliers",
    "diff_between_runs",
    "double_charge_suspects",
    "duplicate_customer_fanout",
    "late_arrival_report",
    "load_row_accounting",
    "load_volume_anomalies",
    "redelivered_transactions",
    "source_column_profile",
    "stratified_audit_sample",
    "unmatched_customer_ids",
]
