"""daymart: a PySpark library that turns raw daily retail-price and
transport-usage feeds into an analysis-ready star schema in Parquet, plus
the analyses, checks, incremental refreshes and streams built on it."""

__version__ = "0.1.0"
