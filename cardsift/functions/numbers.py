"""Predicates and conversions for doubles that may be null, NaN or infinite.

Expressions over all 29 features are built as SQL strings, so they take one JVM call instead
of one call per column and operator.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnan, lit, when

from cardsift.schema import FEATURE_COLUMNS


def double_literal(value: float) -> str:
    """Return SQL for a double literal with no loss of precision."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def array_of(expressions: Sequence[str]) -> Column:
    """Build an array column from column names or SQL expressions."""
    return expr(f"array({', '.join(expressions)})")


def label_at(labels: Sequence[str], index_column: str) -> Column:
    """Look up a label by the zero-based index in ``index_column``."""
    return array_of([f"'{label}'" for label in labels])[col(index_column)]


def finite_sql(column: str) -> str:
    """Return a SQL predicate that the column is not null, infinite or NaN. Relies on Spark sorting NaN last."""
    return f"coalesce(abs({column}) < {double_literal(math.inf)}, false)"


def is_finite(*columns: str) -> Column:
    """Check whether all the columns are finite; the result is never null."""
    return expr(" AND ".join(map(finite_sql, columns)))


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(column), col(column))


def sum_finite(column: str, condition: Column | None = None) -> Column:
    """Sum the finite values that meet ``condition``, returning 0 if there are none."""
    values = finite_or_null(column)
    return coalesce(
        F.sum(values if condition is None else when(condition, values)), lit(0.0)
    )


def exceeds(column: str, threshold: float) -> Column:
    """Check whether the column is strictly above ``threshold``; the result is never null.

    NaN is excluded explicitly because Spark treats it as greater than every number.
    """
    value = col(column)
    return coalesce((value > threshold) & ~isnan(value), lit(False))


def is_scorable() -> Column:
    """Check whether all features are finite, so that a model can score the row."""
    return is_finite(*FEATURE_COLUMNS)


def is_labelled() -> Column:
    """Check whether the row is labelled legitimate (0) or fraud (1); null if the label is null."""
    return col("tx_class").isin(0, 1)


def is_usable() -> Column:
    """Check whether the row is valid for training: both scorable and labelled."""
    return is_labelled() & is_scorable()


def is_fraud_label() -> Column:
    """Check whether the row is labelled as fraud."""
    return col("tx_class") == 1
