"""Skew-resistant joins and rankings for data in which a single key holds a large fraction of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit, pmod, row_number

from shoptrail.runtime import checkpoint

ROWS_PER_SALT = 50_000
MAX_SALTS = 4096
MAX_HOT_KEYS = 1000
MAX_BROADCAST_ROWS = 200_000
# Spark applies its window group limit optimization before the shuffle only up to this rank.
MAP_SIDE_RANK_LIMIT = 1000
RANK_SALTS = 256


def find_hot_keys(sizes: DataFrame, key: str, size: str) -> DataFrame:
    """Return the most frequent keys, with the number of salt buckets for each in ``salts``.

    ``sizes`` must have one row per key. The result has at most `MAX_HOT_KEYS` rows, so it is safe to
    broadcast. Any omitted key has at most `ROWS_PER_SALT` rows or 0.1% of all rows, whichever is larger.
    """
    hot_keys = (
        sizes.where(f"{size} > {ROWS_PER_SALT}")
        .orderBy(desc(size), key)
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.selectExpr(
        key, f"int(least(ceil({size} / {ROWS_PER_SALT}), {MAX_SALTS})) AS salts"
    )


def add_salt(df: DataFrame, hot_keys: DataFrame, key: str, salt_expr: str) -> DataFrame:
    """Add a ``salt`` column derived from the hash of ``salt_expr`` for hot keys, and 0 for all other keys.

    The join is null-safe, so null can also be a hot key.
    """
    salt_counts = broadcast(hot_keys.withColumnRenamed(key, "hot_key"))
    joined = df.join(salt_counts, expr(f"{key} <=> hot_key"), "left")
    return joined.selectExpr(
        "* EXCEPT (hot_key, salts)",
        f"coalesce(pmod(hash({salt_expr}), salts), 0) AS salt",
    )


def replicate_per_salt(lookup: DataFrame) -> DataFrame:
    """Replicate each row once per salt value. Rows with null ``salts`` appear once, with salt 0."""
    return lookup.selectExpr(
        "* EXCEPT (salts)", "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt"
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: DataFrame,
    salt_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to distribute their rows across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
    Use this function when ``lookup`` was just aggregated by the join key, which prevents that optimization.
    """
    replicated_lookup = replicate_per_salt(
        lookup.join(broadcast(hot_keys), key, "left")
    )
    return (
        add_salt(df, hot_keys, key, salt_expr)
        .join(replicated_lookup, [key, "salt"], how)
        .drop("salt")
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_expr: str,
    how: str = "inner",
    entries: int = 1,
) -> DataFrame:
    """Join a narrow ``lookup`` of unbounded size, using a broadcast join if it is small and a salted join otherwise.

    ``lookup`` is counted eagerly, so it should be materialized or checkpointed. If its rows contain arrays,
    set ``entries`` to the maximum array length to scale the size estimate.
    """
    if lookup.count() * entries <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), key, how)
    return salted_join(
        df,
        lookup,
        key,
        find_hot_keys(df.groupBy(key).count(), key, "count"),
        salt_expr,
        how,
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    size: int,
    rank_col: str = "rn",
) -> DataFrame:
    """Return the top ``size`` rows of each group, ranked from 1. ``order`` must have no ties.

    Rows are pre-filtered to a local top N, so no task sorts an entire group.
    """
    if size >= MAP_SIDE_RANK_LIMIT:
        salted_window = Window.partitionBy(
            *group_cols, pmod(F.hash(*df.columns), lit(RANK_SALTS))
        ).orderBy(*order)
        df = df.withColumn(rank_col, row_number().over(salted_window)).where(
            f"{rank_col} <= {size}"
        )
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.where(f"{rank_col} <= {size}")


def top_n_global(
    df: DataFrame, order: Sequence[Column | str], size: int, rank_col: str = "rn"
) -> DataFrame:
    """Return the top ``size`` rows, ranked from 1. The limit is applied before the single-partition window."""
    return (
        df.orderBy(*order)
        .limit(size)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order)))
    )


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], rank_col: str = "rn"
) -> DataFrame:
    """Add a global row number starting at 1, using a distributed sort and per-partition offsets."""
    sorted_df = checkpoint(
        df.orderBy(*order).selectExpr(
            "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _id"
        )
    )
    offsets = (
        sorted_df.groupBy("_part")
        .agg(expr("count(*) AS size"), expr("max(_id) AS last_id"))
        .selectExpr("_part", "sum(size) OVER (ORDER BY _part) - last_id AS _offset")
    )
    return sorted_df.join(broadcast(offsets), "_part").selectExpr(
        *df.columns, f"_id + _offset AS {rank_col}"
    )
