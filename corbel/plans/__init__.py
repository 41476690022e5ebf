"""The analyses: each is a function of DataFrames, with an ``*_at(spark, root)`` runner."""
