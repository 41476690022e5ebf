"""corbel: batch and streaming analytics jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``corbel.sources``   -- readers and writers: table scans, delimited and JSON loads,
  text folders, keyed record topics, wide-column cell exports, write-once publishing.
* ``corbel.functions`` -- column expressions: tokenizers and exact-literal parsing.
* ``corbel.operators`` -- reusable relational operators built from DataFrame calls:
  cogroup, nesting, unmatched rows, top-k, rates, unordered pairs, connected components.
* ``corbel.plans``     -- the analyses themselves (hotel bookings, workforce, films,
  flights, text, wide-column tables, landed files, the hotel warehouse).
* ``corbel.streaming`` -- Structured Streaming jobs over keyed record topics.

Every analysis is a function from DataFrames to a DataFrame, plus an ``*_at(spark, root)``
variant that reads the named Parquet tables under ``root`` and runs it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
