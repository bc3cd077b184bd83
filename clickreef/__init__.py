"""clickreef: clickstream analytics for an online shop, built on Spark DataFrames.

Operators are plain functions from DataFrames to DataFrames (``clickreef.operators``);
jobs bind them to a folder of tables (``clickreef.plans``); ``clickreef.streaming``
keeps the same results current as events arrive.
"""

__version__ = "0.1.0"
