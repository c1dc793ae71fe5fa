"""Trade-based money-laundering analytics on Spark.

Each package depends only on those listed before it:

- ``functions``: Column expressions.
- ``scaling``: joins, windows and quantiles that handle data skew.
- ``sources``: schemas, readers and writers.
- ``operators``: DataFrame transformations for detection, screening and reporting.
- ``ml``: trained models.
- ``stores``: persistent tables that are updated across runs.
- ``streaming``: streaming jobs.
- ``plans``: runnable jobs that apply these packages to a directory of tables.

The separate ``llm`` package prepares text corpora for training language models.
"""

__version__ = "0.3.0"
