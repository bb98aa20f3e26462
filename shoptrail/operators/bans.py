"""Blacklist rule for the ad click log.

Clicks are evaluated in five-second arrival slots. A user is banned in the first slot in which a click takes
their total for one event day and ad above the threshold. All clicks in that slot are accepted; later ones are dropped.

Every click before the ban is accepted, so the ban can be derived from the raw clicks with a running sum.
Processing one slot at a time therefore gives the same result as processing the whole log in one batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnull

from shoptrail.functions import clock
from shoptrail.operators.skew import MAX_BROADCAST_ROWS, lookup_join

BAN_THRESHOLD = 100
SLOT_SECONDS = 5
USER_KEY = ("date", "userid", "adid")


def arrival_slot() -> Column:
    """Return the start of the slot in which a click arrived."""
    return clock.period_start("arrived_at", SLOT_SECONDS)


def build_initial_blacklist(prior_blacklist: DataFrame) -> DataFrame:
    """Return the distinct users banned before the log starts, with a null ``banned_at``."""
    return (
        prior_blacklist.select("userid")
        .distinct()
        .selectExpr("userid", "timestamp(NULL) AS banned_at")
    )


def opening_counts(prior_counts: DataFrame) -> DataFrame:
    """Return the click counts from before the log starts, in the schema of `count_user_clicks`."""
    return prior_counts.selectExpr(*USER_KEY, "clickcount AS clickCount")


def count_user_clicks(clicks: DataFrame) -> DataFrame:
    """Compute ``clickCount`` per event day, user and ad."""
    return clicks.groupBy(*USER_KEY).agg(expr("count(*) AS clickCount"))


def _compute_running_counts(clicks: DataFrame, initial_counts: DataFrame) -> DataFrame:
    """Compute ``clickCount`` and the running ``total`` per key and ``slot``, starting from ``initial_counts``.

    Clicks are pre-aggregated, so the window has one row per slot regardless of a user's click rate.
    """
    slot_counts = clicks.groupBy(*USER_KEY, arrival_slot().alias("slot")).agg(
        expr("count(*) AS clickCount")
    )
    total_expr = f"sum(clickCount) OVER (PARTITION BY {', '.join(USER_KEY)} ORDER BY slot NULLS FIRST) AS total"
    return (
        slot_counts.unionByName(initial_counts, allowMissingColumns=True)
        .selectExpr("*", total_expr)
        .where("slot IS NOT NULL")
    )


def find_users_to_ban(
    clicks: DataFrame, initial_counts: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Return (userid, banned_at) for users whose ``clicks`` plus ``initial_counts`` exceed the threshold."""
    over_threshold = _compute_running_counts(clicks, initial_counts).where(
        f"total > {threshold}"
    )
    return over_threshold.groupBy("userid").agg(expr("min(slot) AS banned_at"))


def find_users_to_ban_from_totals(
    clicks: DataFrame,
    totals: DataFrame,
    threshold: int = BAN_THRESHOLD,
    suspects: int | None = None,
) -> DataFrame:
    """Like `find_users_to_ban`, but work backwards from each key's ``total``, which already includes ``clicks``.

    ``suspects`` is the number of totals over the threshold, if known. If they are few enough to broadcast, only
    their clicks are shuffled. Otherwise clicks are aggregated before the join to avoid skew from hot keys.
    """
    over_threshold = totals.where(f"total > {threshold}").selectExpr(
        *(f"{name} AS over_{name}" for name in USER_KEY), "total"
    )
    join_condition = expr(" AND ".join(f"{name} <=> over_{name}" for name in USER_KEY))
    click_slots = clicks.select(*USER_KEY, arrival_slot().alias("slot"))
    if suspects is not None and suspects <= MAX_BROADCAST_ROWS:
        slot_counts = (
            click_slots.join(broadcast(over_threshold), join_condition)
            .groupBy(*USER_KEY, "slot", "total")
            .count()
        )
    else:
        slot_counts = (
            click_slots.groupBy(*USER_KEY, "slot")
            .count()
            .join(over_threshold, join_condition)
        )
    descending_window = (
        f"OVER (PARTITION BY {', '.join(USER_KEY)} ORDER BY slot DESC NULLS FIRST)"
    )
    return (
        slot_counts.selectExpr(
            "userid",
            "slot",
            f"total - sum(count) {descending_window} + count AS through",
        )
        .where(f"through > {threshold}")
        .groupBy("userid")
        .agg(expr("min(slot) AS banned_at"))
    )


def build_final_blacklist(
    clicks: DataFrame,
    prior_blacklist: DataFrame,
    prior_counts: DataFrame,
    threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """Return the blacklist after processing a complete stored log: previously banned users plus new bans."""
    initial_blacklist = build_initial_blacklist(prior_blacklist)
    users_to_ban = find_users_to_ban(clicks, opening_counts(prior_counts), threshold)
    return initial_blacklist.unionByName(
        users_to_ban.join(initial_blacklist, "userid", "left_anti")
    )


def accepted_clicks(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return clicks up to and including their user's ban slot, added as ``banned_at`` (null if never banned).

    A blacklisted user with a null ``banned_at`` was banned before the log began and has no accepted clicks.
    """
    bans = blacklist.selectExpr("userid", "banned_at", "true AS listed")
    clicks_with_bans = lookup_join(clicks, bans, "userid", "record_id", "left")
    return clicks_with_bans.where(
        isnull("listed") | (arrival_slot() <= col("banned_at"))
    ).drop("listed")


def sweep_thresholds(
    clicks: DataFrame,
    prior_blacklist: DataFrame,
    prior_counts: DataFrame,
    thresholds: Sequence[int],
) -> DataFrame:
    """Count the new bans, accepted clicks and dropped clicks that each threshold would produce."""
    slot_stats = (
        _compute_running_counts(clicks, opening_counts(prior_counts))
        .groupBy("userid", "slot")
        .agg(expr("sum(clickCount) AS clicks"), expr("max(total) AS peak"))
        .withColumn("day", clock.tick("slot", clock.DAY))
    )
    # A slot is accepted if the user's maximum total over earlier slots is within the threshold. The running maximum
    # is computed within each arrival day and then across days, so no window partition holds a user's full history.
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    daily_stats = (
        slot_stats.selectExpr(
            "*",
            f"max(peak) OVER (PARTITION BY userid, day ORDER BY slot {preceding_frame}) AS high",
        )
        .groupBy("userid", "day")
        .agg(
            expr("sum(clicks) AS clicks"),
            expr("max(peak) AS peak"),
            *(
                expr(f"sum(if(high > {limit}, 0, clicks)) AS within_{limit}")
                for limit in thresholds
            ),
        )
    )
    user_stats = (
        daily_stats.selectExpr(
            "*",
            f"max(peak) OVER (PARTITION BY userid ORDER BY day {preceding_frame}) AS high",
        )
        .groupBy("userid")
        .agg(
            expr("sum(clicks) AS clicks"),
            expr("max(peak) AS peak"),
            *(
                expr(f"sum(if(high > {limit}, 0, within_{limit})) AS within_{limit}")
                for limit in thresholds
            ),
        )
        .join(
            build_initial_blacklist(prior_blacklist).selectExpr(
                "userid", "true AS listed"
            ),
            "userid",
            "left",
        )
    )
    totals = user_stats.selectExpr(
        "coalesce(sum(clicks), 0) AS clicks",
        *(
            f"count_if(listed IS NULL AND peak > {limit}) AS bans_{limit}"
            for limit in thresholds
        ),
        *(
            f"coalesce(sum(if(listed, 0, within_{limit})), 0) AS kept_{limit}"
            for limit in thresholds
        ),
    )
    stack_args = ", ".join(
        f"{limit}, bans_{limit}, kept_{limit}, clicks - kept_{limit}"
        for limit in thresholds
    )
    return totals.selectExpr(
        f"stack({len(thresholds)}, {stack_args}) AS (threshold, new_bans, accepted_clicks, dropped_clicks)"
    )
