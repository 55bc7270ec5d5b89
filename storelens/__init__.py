"""storelens: e-commerce analytics on Spark.

Revenue trends, customer rankings, category margins and returns, discount and
channel segments, marketing return, checkout-experiment results and data
quality checks, computed from the raw exports of an online store (customers,
orders, order lines, products, campaigns and an order change feed).

Every analysis is a function from DataFrames to a lazy DataFrame built from
Spark's own operators; ``storelens.reports`` binds each analysis to the six
tables stored under one folder.
"""

__version__ = "0.1.0"
