"""The named jobs, each a function of ``(spark, base_dir, **params)``."""
