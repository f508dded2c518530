"""Press-archive analytics on Spark: load article pages, score headlines, report sentiment."""

__version__ = "0.1.0"
