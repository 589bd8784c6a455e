"""Builders that express model arithmetic as Spark SQL strings.

A model expands to hundreds of terms. A SQL string reaches the JVM in one call, whereas building it
from ``Column`` objects would take thousands. The expressions compile to straight-line code.
"""

from collections.abc import Iterable, Sequence

# Below this exponent, ``pow(...) - 1`` loses precision to cancellation, so ``expm1`` is used.
SMALL_EXPONENT = 1e-3
MAX_SUM_CHAIN_LENGTH = 32


def number(value: float) -> str:
    """Format a value as a SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D"


def array_expr(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def sum_expr(terms: Sequence[str]) -> str:
    """Sum the terms, splitting long sums in half to keep the expression tree shallow."""
    if len(terms) <= MAX_SUM_CHAIN_LENGTH:
        return " + ".join(terms)
    middle = len(terms) // 2
    return f"({sum_expr(terms[:middle])}) + ({sum_expr(terms[middle:])})"


def dot_product_expr(weights: Iterable[float], columns: Sequence[str]) -> str:
    return sum_expr(
        [f"{number(w)} * {column}" for w, column in zip(weights, columns, strict=True)]
    )


def squared_distance(columns: Iterable[str], target: Iterable[str]) -> str:
    pairs = zip(columns, target, strict=True)
    return sum_expr([f"pow({value} - {column}, 2D)" for column, value in pairs])


def finite_or_zero(column: str) -> str:
    """Replace null, NaN and infinity with 0 in a double column."""
    return f"coalesce(if(abs({column}) < double('Infinity'), {column}, NULL), 0D)"


def position_of_minimum(column: str) -> str:
    """Return the 0-based index of an array's minimum, taking the first on ties."""
    return f"cast(array_position({column}, array_min({column})) - 1 AS int)"


def yeo_johnson(column: str, power: float, origin: float = 0.0) -> str:
    """Apply the Yeo-Johnson transform relative to ``origin``.

    Changing the origin shifts and scales all values equally, so z-scores are unaffected. Values
    near the origin stay finite and distinct under powers that would otherwise overflow or lose
    precision. See Yeo and Johnson, Biometrika 87(4), 2000.
    """
    positive = _power_transform_expr(column, power, sign=1)
    negative = _power_transform_expr(f"-{column}", 2 - power, sign=-1)
    if not origin:
        # Most title columns are 0, so skip the power computation for zeros.
        return f"if({column} > 0D, {positive}, if({column} < 0D, {negative}, 0D))"
    sign, exponent, opposite_sign_expr = (
        (1, power, negative) if origin > 0 else (-1, 2 - power, positive)
    )
    signed_value = f"{number(sign)} * {column}"
    scale = number(1 + abs(origin))
    same_sign_expr = _power_transform_expr(
        f"((1D + greatest({signed_value}, 0D)) / {scale} - 1D)", exponent, sign
    )
    return f"({same_sign_expr} + if({signed_value} < 0D, {opposite_sign_expr} * pow({scale}, {number(-exponent)}), 0D))"


def z_score(column: str, power: float, origin: float, mean: float, scale: float) -> str:
    value = yeo_johnson(column, power, origin)
    # Features are never null. Marking this non-nullable removes null checks from downstream terms.
    return f"coalesce(({value} - {number(mean)}) * {number(1 / scale)}, 0D)"


def _power_transform_expr(value: str, power: float, sign: int) -> str:
    """Build ``sign * ((1 + value)**power - 1) / power``, or its limit at power 0."""
    if power == 0:
        return f"log1p({value}) * {number(sign)}"
    if abs(power) < SMALL_EXPONENT:
        return f"expm1({number(power)} * log1p({value})) / {number(sign * power)}"
    return f"(pow(1D + {value}, {number(power)}) - 1D) * {number(sign / power)}"
