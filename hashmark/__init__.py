"""College football analytics on Apache Spark, from raw web responses to ratings and models."""

__version__ = "0.1.0"
