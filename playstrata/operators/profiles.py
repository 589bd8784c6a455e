"""Leniently parse pre-aggregated player profiles from external systems into feature rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, reverse

from playstrata.functions import formulas
from playstrata.model import SegmentationModel
from playstrata.operators import scoring
from playstrata.schema import MEASURES, TITLE_HOURS, title_columns

ENTRIES_TYPE = "array<struct<game_name string, hours double>>"


def build_profile_features(profiles: DataFrame, titles: Sequence[str]) -> DataFrame:
    """Replace the measures and per-title hours with feature columns for ``titles``.

    Hours may be a map or an array of ``(game_name, hours)``; duplicate titles use the last entry.
    Missing columns and missing, null or non-finite values default to 0.
    """
    dtypes = dict(profiles.dtypes)
    entries = TITLE_HOURS if TITLE_HOURS in dtypes else "NULL"
    if dtypes.get(TITLE_HOURS, "").startswith("map"):
        entries = f"map_entries({entries})"
    reversed_df = profiles.withColumn(
        "_entries", reverse(F.expr(entries).cast(ENTRIES_TYPE))
    )
    arrays_df = reversed_df.withColumns(
        {
            "_titles": col("_entries.game_name"),
            "_hours": col("_entries.hours"),
            "_wanted": lit(list(titles)),
        }
    )

    exprs = {name: name if name in dtypes else "NULL" for name in MEASURES} | {
        column: f"get(_hours, int(array_position(_titles, _wanted[{position}])) - 1)"
        for position, column in enumerate(title_columns(len(titles)))
    }
    other_columns = [
        f"`{name}`" for name in profiles.columns if name not in (*MEASURES, TITLE_HOURS)
    ]
    return arrays_df.selectExpr(
        *other_columns, *[f"double({expr}) AS {name}" for name, expr in exprs.items()]
    ).selectExpr(
        *other_columns,
        *[f"{formulas.finite_or_zero(name)} AS {name}" for name in exprs],
    )


def label_profiles(profiles: DataFrame, model: SegmentationModel) -> DataFrame:
    """Convert stored profiles to feature rows and add ``raw_cluster`` and ``persona_id``."""
    return scoring.label(build_profile_features(profiles, model.top_games), model)
