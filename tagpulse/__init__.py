"""tagpulse: hashtag trend and sentiment analytics on Spark.

The package turns raw tweet dump lines into cleaned Spanish tweets, counts and
ranks their hashtags, and scores each hashtag token against positive and
negative word lists. Every step is a DataFrame transformation built from
Spark's own functions, so one code path serves a laptop and a large cluster.

Layout:

- ``functions``: Column expressions (patterns, tokens, buckets).
- ``sources``: readers for the tables and text folders the jobs consume.
- ``operators``: DataFrame-to-DataFrame steps (cleaning, counting, scoring...).
- ``sinks``: writers for tab-separated text, compressed and keyed tables.
- ``plans``: the named jobs, each a function of ``(spark, base_dir)``.
- ``streaming``: Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
