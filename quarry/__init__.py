"""quarry: click-log policy evaluation, text counting and near-duplicate mining on Spark.

Every job is a function from DataFrames to DataFrames (``quarry.operators``),
fed by explicit-schema readers (``quarry.sources``) and wired into runnable
table-level jobs (``quarry.plans``) and Structured Streaming jobs
(``quarry.streaming``).
"""

__all__ = ["session"]
