"""Feature standardisation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def standardize_features(
    df: DataFrame, features: Mapping[str, str]
) -> dict[str, Column]:
    """Scale SQL expressions to mean 0 and variance 1 over ``df``. Constant features and nulls map to 0."""
    stats = df.selectExpr(
        *(
            f"struct(avg({expr}) AS mean, if(min({expr}) < max({expr}), stddev_pop({expr}), 0) AS spread) AS {name}"
            for name, expr in features.items()
        )
    ).first()
    return {
        name: coalesce((F.expr(expr) - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
        for (name, expr), (mean, stddev) in zip(features.items(), stats, strict=True)
    }
