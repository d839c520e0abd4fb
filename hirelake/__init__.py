"""Job-market analytics on Spark: from crawled listing pages to marts, history and models."""

__version__ = "0.1.0"
