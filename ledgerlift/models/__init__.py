"""Predictive models trained on transaction data."""

from ledgerlift.models.amounts import impute_missing_amounts
from ledgerlift.models.categories import infer_customer_category
from ledgerlift.models.forecast import daily_volume_forecast
from ledgerlift.models.lapse import customer_lapse_scores
from ledgerlift.models.segments import customer_segments

__all__ = [
    "customer_lapse_scores",
    "customer_segments",
    "daily_volume_forecast",
    "impute_missing_amounts",
    "infer_customer_category",
]
