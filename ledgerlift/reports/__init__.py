"""Exact and approximate purchase metrics."""

from ledgerlift.reports.estimates import (
    approx_amount_percentiles,
    approx_hot_keys,
    approx_rolling_customers,
)
from ledgerlift.reports.revenue import (
    category_revenue_rollup,
    customer_spend_summary,
    monthly_cohort_retention,
    top_customers_per_category,
)
from ledgerlift.reports.running_spend import customer_running_spend

__all__ = [
    "approx_amount_percentiles",
    "approx_hot_keys",
    "approx_rolling_customers",
    "category_revenue_rollup",
    "customer_running_spend",
    "customer_spend_summary",
    "monthly_cohort_retention",
    "top_customers_per_category",
]
