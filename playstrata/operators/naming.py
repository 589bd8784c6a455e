"""Map raw clusters to stable personas.

K-means cluster ids are arbitrary. Assigning personas from each cluster's medians keeps their
meaning consistent across retraining.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from playstrata.operators.medians import summarize_columns
from playstrata.personas import CASUAL, COLLECTOR, PERSONA_IDS, SPECIALIST, SPENDER

PROFILE_COLUMNS = {
    "total_play_hours": "median_total_hours",
    "games_purchased": "median_purchased",
    "max_play_hours": "median_max_hours",
    "play_to_purchase_ratio": "median_ratio",
}

# Personas are assigned in this order, each to its highest-scoring unassigned cluster.
PERSONA_SCORERS = {
    SPENDER: lambda cluster: cluster.median_total_hours * cluster.median_purchased,
    COLLECTOR: lambda cluster: cluster.median_purchased,
    SPECIALIST: lambda cluster: cluster.median_max_hours,
}


def cluster_profiles(players: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute player counts and exact medians of raw measures per ``keys`` and ``raw_cluster``."""
    keys = [*keys, "raw_cluster"]
    return summarize_columns(players, keys, list(PROFILE_COLUMNS)).select(
        *keys,
        col("rows").alias("players"),
        *[
            col(measure)["median"].alias(name)
            for measure, name in PROFILE_COLUMNS.items()
        ],
    )


def map_clusters_to_personas(profiles: Sequence[Row]) -> dict[int, int]:
    """Map each raw cluster to a persona id, given the rows of ``cluster_profiles``.

    Ties are broken by the lowest raw cluster id. Unassigned clusters default to ``CASUAL``.
    """
    if len(profiles) < len(PERSONA_IDS):
        raise ValueError(
            f"{len(PERSONA_IDS)} personas need as many clusters with players, not {len(profiles)}"
        )
    personas = {
        raw_cluster: CASUAL for raw_cluster in sorted(p.raw_cluster for p in profiles)
    }
    for persona, scorer in PERSONA_SCORERS.items():
        unassigned = [p for p in profiles if personas[p.raw_cluster] == CASUAL]
        best_match = max(
            unassigned, key=lambda profile: (scorer(profile), -profile.raw_cluster)
        )
        personas[best_match.raw_cluster] = persona
    return personas
