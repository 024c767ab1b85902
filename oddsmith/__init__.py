"""Table profiling, boosted tree tuning and batch scoring on Spark."""

__version__ = "0.1.0"
