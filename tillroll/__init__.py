"""Marketplace order analytics on Spark.

Load and validate the raw order exports, publish them as one snapshot, and
compute funnels, cohorts, RFM segments, repeat-purchase intervals, spend
concentration, category and seller revenue, models and report tables as
PySpark DataFrame jobs. See the README for the layout and how to run it.
"""

__version__ = "0.1.0"
