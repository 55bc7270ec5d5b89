"""Structured Streaming versions of the order reports and the change merge.

Order rows and order changes land as files in a folder; each job reads that
folder as a stream, keeps its progress and state in a checkpoint folder and
writes its current result after every micro-batch. No watermark is set: the
reports promise that no row is dropped however late it lands, so state for
exact distinct counts is kept for the life of the query.
"""

from storelens.streaming.jobs import (
    current_orders,
    start_ab_monitor,
    start_category_return_rate,
    start_late_order_counts,
    start_monthly_revenue,
    start_order_changes_upsert,
)

__all__ = [
    "current_orders",
    "start_ab_monitor",
    "start_category_return_rate",
    "start_late_order_counts",
    "start_monthly_revenue",
    "start_order_changes_upsert",
]
