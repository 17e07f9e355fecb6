"""coursetrack: Spark jobs for online-learning activity.

Loads monthly activity files (video views, section and project feedback,
mentor threads) into typed, partitioned tables, quarantines malformed
records so they can be repaired and replayed, gates reports on clean
inputs, and builds engagement, rating and ranking reports per degree.

Everything runs as DataFrame / Spark SQL / Structured Streaming plans.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
