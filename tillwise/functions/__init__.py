"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from tillwise.functions.features import feature_map
from tillwise.functions.dates import as_of_date, days_ago_date, local_datetime, recency_days
from tillwise.functions.money import MONEY_DECIMAL, exact_mean, exact_sum
from tillwise.functions.synthetic import seeded_uniform
from tillwise.functions.text import sanitize_text

__all__ = [
    "MONEY_DECIMAL",
    "as_of_date",
    "days_ago_date",
    "exact_mean",
    "exact_sum",
    "feature_map",
    "local_datetime",
    "recency_days",
    "sanitize_text",
    "seeded_uniform",
]
