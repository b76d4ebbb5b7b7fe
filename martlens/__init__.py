"""martlens: retail order analytics on Spark.

The library turns raw marketplace exports (orders, items, products, customers,
payments, reviews, category translations and saved currency pages) into one
wide fact table, ``analytics_master``, and computes dashboard reports from it.
Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one lazy plan per job; only the sources and sinks run actions.
"""

__version__ = "0.1.0"
