"""Column-level helpers shared by the analyses: rounding, exact ratios and means,
order-day parsing and statistical tail probabilities."""

from storelens.functions.columns import (
    days_between,
    exact_mean,
    exact_ratio,
    money,
    order_daytime,
    percent,
    year_month,
)

__all__ = [
    "days_between",
    "exact_mean",
    "exact_ratio",
    "money",
    "order_daytime",
    "percent",
    "year_month",
]
