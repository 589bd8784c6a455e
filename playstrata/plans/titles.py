"""Title-level reports that depend only on the log."""

from pyspark.sql import DataFrame, SparkSession

from playstrata.operators import titles
from playstrata.sources.tables import Data, InputTables


def title_play_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each title's hours, buyer and player counts, and share of buyers who played it."""
    return titles.compute_play_rates(InputTables(spark, data).log)


def titles_played_together(
    spark: SparkSession,
    data: Data,
    top: int = titles.TOP_PARTNERS,
    min_shared: int = titles.MIN_SHARED_PLAYERS,
) -> DataFrame:
    """Find the most frequently co-played titles for each title, as candidates for bundling."""
    return titles.top_co_played_titles(InputTables(spark, data).log, top, min_shared)
