"""Spark jobs for customer data marts, loyalty streaks and text counts.

Every job takes a ``SparkSession`` and its ``inputs`` (see ``martloom.sources.inputs``) and returns a
DataFrame. The underlying transformations take and return DataFrames and can be used on their own.
"""

__version__ = "0.1.0"
