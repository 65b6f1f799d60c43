"""Multi-touch marketing attribution on Apache Spark.

From web sessions, conversions and session costs the package builds each
conversion's customer journey, shares the conversion's credit among the
journey's sessions (with a built-in model or an external scorer), and reports
spend, attributed orders, attributed revenue, cost per order and return on ad
spend per channel and day.

Every step is a function from DataFrames to DataFrames; only the sinks, the
remote scorer and the run plans have side effects.
"""

__all__ = ["schemas"]
