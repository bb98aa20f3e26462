"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    lit,
    make_valid_utf8,
    transform,
)


def sanitize_text(column: Column | str = "text") -> Column:
    """Sanitize operator input, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized text, to avoid name collisions with an operator's own columns."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def is_finite_vector(column: str) -> Column:
    """Check whether a vector is non-null and has no null, infinite or NaN components."""
    all_finite = forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return coalesce(all_finite, lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row no matter how often ``body`` references it.

    An intermediate column does not guarantee this, because the optimizer inlines it into filters and lambdas.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]
