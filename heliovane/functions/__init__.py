"""Scalar expressions as Spark SQL strings, usable in `where`, `selectExpr` and `spark.sql`."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Extra grouping key for large sketches, so that a single task does not have to merge the sketches of all the others.
MERGE_SALT = "spark_partition_id() % 256"


def alias_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword name."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def over(partition_by: Iterable[str], order_by: str = "", frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_clause} {frame})"


def round_for_comparison(value: str) -> str:
    """Round to six decimal places, so that floating-point summation order does not affect comparisons."""
    return f"round({value}, 6)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp `value` to [`low`, `high`], preserving nulls."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def is_number(value: str) -> str:
    """Build a predicate that is true for a double that is neither null nor NaN, and false otherwise."""
    return f"({value} IS NOT NULL AND NOT isnan({value}))"


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over non-null pairs. The result is null if either input is constant."""
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"IF({both_vary}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
