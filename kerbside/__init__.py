"""Spark jobs that prepare accident data, train severity classifiers and serve predictions."""

__version__ = "0.1.0"
