"""sluice: Spark-native landing, cleaning and analytics for order, SMS and clickstream topics.

Operators are plain ``DataFrame -> DataFrame`` functions that run on batches and, where Spark
allows, on streams. Jobs in :mod:`sluice.plans` wire them to tables.
"""

__version__ = "0.1.0"
