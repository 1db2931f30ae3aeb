"""pitchside: fantasy-football squad analytics on Spark.

The library turns raw player, club, fixture and match-history data into
typed tables, scores players by recent form or an expected-points model,
and picks the best squad under a budget, exact position quotas and a
per-club cap -- for any number of leagues, seasons and scenarios in one
Spark job.

Layout:

* ``functions``  -- column expressions (parsing, scoring, rounding, names).
* ``sources``    -- readers for parquet tables, JSON documents and saved pages.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- end-to-end jobs, each a function of ``(spark, folder)``.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
