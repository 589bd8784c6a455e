"""Column expressions for game titles. Matching is sensitive to case, whitespace and Unicode form."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    lit,
    regexp_extract,
    when,
)

REGEX_METACHARACTERS = frozenset(r"\.^$*+?()[]{}|")


def title_position(titles: Sequence[str]) -> Column:
    """Return the 1-based index of ``game_name`` in ``titles``, or 0 if it is null or not found."""
    title_array = lit(list(titles)).cast("array<string>")
    return coalesce(array_position(title_array, col("game_name")), lit(0)).cast("int")


def in_franchise(pattern: str) -> Column:
    """Check if ``game_name`` contains a match for the regex. Null titles evaluate to false."""
    title = col("game_name")
    # A literal substring match is faster and can be pushed down to the Parquet scan.
    is_literal = not REGEX_METACHARACTERS.intersection(pattern)
    return title.isNotNull() & (
        title.contains(pattern) if is_literal else title.rlike(pattern)
    )


def franchises_of_title(patterns: Mapping[str, str]) -> Column:
    """Return the names of all franchises that ``game_name`` belongs to."""
    matches = [when(in_franchise(pattern), name) for name, pattern in patterns.items()]
    return array_compact(array(*matches).cast("array<string>"))


def edition_year(series: str) -> Column:
    """Extract the year from a title of the exact form ``<series> YYYY``; otherwise return null."""
    pattern = rf"\A{re.escape(series)} ([0-9]{{4}})\z"
    return regexp_extract("game_name", pattern, 1).try_cast("int")
