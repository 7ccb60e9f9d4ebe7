"""postlake: a Spark-native engine for a social-post data lake.

The library validates landed post files against declarative rules, reports on
and gates each batch by data quality, flattens records into date-partitioned
Parquet with JSON and CSV copies, applies retention, and answers engagement,
hashtag, language, author and volume questions. Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans, prunes and parallelises the work.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
