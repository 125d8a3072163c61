"""All tables that later jobs read, kept under fixed names in one folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.jobs import evaluation, features, league
from formline.session import fresh_path

#: The stored tables, in the order in which they are brought up to date.
STORED = ("landed", "golden", "league", "crosswalk", "baselines")


def refresh_stored_tables(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Bring the tables ``landed``, ``golden``, ``league``, ``crosswalk`` and ``baselines`` under ``path`` up to date.

    The golden table is built from the stored landed rows and the baselines from the
    stored golden table. A run replaces what an earlier one stored, so a run that
    stopped part-way is repaired by the next. Returns each table's row count.
    """
    path = path or fresh_path(spark, "stored_tables")
    at = {name: f"{path.rstrip('/')}/{name}" for name in STORED}
    features.land_season_logs(spark, tables_dir, path=at["landed"])
    features.build_golden_table(spark, tables_dir, path=at["golden"], landed_path=at["landed"])
    league.normalize_league_stats(spark, tables_dir, path=at["league"])
    league.link_player_names(spark, tables_dir, path=at["crosswalk"])
    evaluation.evaluate_baselines(spark, tables_dir, golden_path=at["golden"]).write.mode("overwrite").parquet(at["baselines"])
    counts = [spark.read.parquet(at[name]).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name in STORED]
    return reduce(DataFrame.unionByName, counts)
