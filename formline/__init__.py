"""formline: fantasy-scoring analytics for per-player game logs on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so Catalyst plans it and the work runs on the executors.
Entity, time and value columns are parameters whose defaults match the
game-log layout.

Subpackages:

- ``functions``: column expressions such as scoring, flags, date parsing and
  the name-matching key and similarity.
- ``sources``: declared schemas, table readers, CSV scans and sinks, season
  landing and HTML table extraction.
- ``operators``: reusable relational steps such as latest-fetch
  de-duplication, prior-games windows, team form, the fuzzy join, error
  metrics, profiles and the chronological split.
- ``plans``: end-to-end pipelines such as the golden feature table,
  baselines, league-stats normalisation, name linking, reports and models.
- ``streaming``: Structured Streaming versions of landing and features.
- ``jobs``: entry points taking ``(spark, tables_dir)`` that read the stored
  tables and run one pipeline.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
