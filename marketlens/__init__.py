"""Spark-native analytics for order-based marketplace data.

Raw marketplace exports (orders, customers, items, payments, reviews,
products, sellers, geolocation, category names, campaigns, daily funnel
counts) are read with declared schemas, checked, profiled and turned into a
star schema; revenue, delivery, segmentation, churn/lifetime-value and
forecasting jobs run on top of it. Every operator is a function that takes
DataFrames and returns a lazy DataFrame built from Spark expressions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
