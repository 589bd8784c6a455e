"""Word, character and line shingles (n-grams) using built-in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, greatest, lit, size, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside a higher-order function's lambda for every
    array element, which is quadratic in the text length.
    """
    return get(transform(array(value), func), 0)


def shingles(tokens: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` tokens, keeping order and duplicates.

    An array shorter than ``width`` yields one null-padded shingle. An empty array yields none.
    """

    def build_shingles(arr: Column) -> Column:
        first_tokens = F.slice(arr, 1, greatest(size(arr) - (width - 1), lit(1)))
        return transform(
            first_tokens,
            lambda token, i: combine(
                token, *(get(arr, i + n) for n in range(1, width))
            ),
        )

    return bind(tokens, build_shingles)
