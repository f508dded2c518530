"""Weighted PageRank over group memberships, computed without materializing member pairs.

The edge weight between two members is the total weight of their common groups. Let ``share`` be a
member's rank divided by its ``strength`` (weighted degree). Its inflow from a group is then the
group's weight times the sum of the other members' shares, so each iteration processes one row per
membership instead of one row per pair.

Shares are always joined to memberships with a shuffle, since a broadcast would collect them on the
driver in every iteration. Members are encoded as numeric IDs. The memberships of a hub are salted
(the ``lane`` column), and its share is replicated for each salt value.

The graph is undirected, so the iteration's eigenvalues are real and bounded by the damping factor.
Chebyshev acceleration (Golub and Varga, 1961) uses this to save about two thirds of the iterations.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.operators.cooccurrence import Groups
from presslake.operators.skew import HOT_KEY_THRESHOLD, join_summary
from presslake.operators.staging import (
    drop_staged,
    freeing_shuffles,
    stage,
    stage_with_metrics,
)

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 400

# Iterations between two staged states reuse a single shuffle of the memberships.
_ITERATIONS_PER_STAGE = 4

_SALT_COUNT_SQL = f"ceil(seats / {HOT_KEY_THRESHOLD})"


def pagerank(
    groups: Groups, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the ``rank`` of each ``member`` with an edge, within the relative ``tolerance``."""
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    memberships = groups.seats().filter("size > 1")
    member_stats = memberships.groupBy("member").agg(
        F.expr("sum(weight * (size - 1)) AS strength"), F.expr("count(*) AS seats")
    )
    members, totals = stage_with_metrics(
        member_stats.selectExpr("*", "monotonically_increasing_id() AS member_id"),
        "members",
        members="count(*)",
        strength="sum(strength)",
    )
    if not totals["members"]:
        return members.selectExpr("member", "0D AS rank")

    teleport = f"({(1 - damping) / totals['members']!r}D / strength)"
    initial = f"{teleport} + {damping / totals['strength']!r}D"
    error_sql = _error_bound(teleport, damping, typical_share=1 / totals["strength"])
    state = members.drop("member").selectExpr(
        "*", f"{initial} AS share", f"{initial} AS before"
    )

    with freeing_shuffles(members.sparkSession):
        memberships = stage(_salt_memberships(memberships, members), "seats")
        staged_states: list[DataFrame] = []
        for iteration, omega in zip(
            range(1, _MAX_ITERATIONS + 1), _chebyshev_weights(damping)
        ):
            state = _compute_inflows(_join_member_state(memberships, state)).selectExpr(
                "member_id",
                "strength",
                "seats",
                f"{teleport} + {damping!r}D * inflow / strength AS plain",
                f"older + {omega!r}D * (plain - older) AS share",
                "before",
            )
            if iteration % _ITERATIONS_PER_STAGE:
                continue
            state, metrics = stage_with_metrics(state, "ranks", error=error_sql)
            drop_staged(*staged_states)
            staged_states = [state]
            log.info(
                "PageRank after %d passes is within %.2g", iteration, metrics["error"]
            )
            if metrics["error"] <= tolerance:
                drop_staged(memberships)
                ranks = state.selectExpr("member_id", "plain * strength AS rank")
                return members.join(ranks.hint("merge"), "member_id").select(
                    "member", "rank"
                )
    raise RuntimeError(
        f"PageRank is not within {tolerance} after {_MAX_ITERATIONS} passes"
    )


def _salt_memberships(memberships: DataFrame, members: DataFrame) -> DataFrame:
    """Key the memberships by ``member_id`` and add the salt column ``lane``."""
    return join_summary(memberships, members, ["member"], "seats").selectExpr(
        "member_id",
        f"pmod(xxhash64(group_id), {_SALT_COUNT_SQL}) AS lane",
        "group_id",
        "weight",
    )


def _join_member_state(memberships: DataFrame, state: DataFrame) -> DataFrame:
    """Join each membership to its member's state. The merge hint prevents an auto-broadcast."""
    replicated = state.selectExpr(
        "*", f"explode(sequence(0, {_SALT_COUNT_SQL} - 1)) AS lane"
    )
    return memberships.join(replicated.hint("merge"), ["member_id", "lane"])


def _compute_inflows(joined_df: DataFrame) -> DataFrame:
    """Sum each member's inflow, keeping its last two shares as ``before`` and ``older``."""
    inflow_sql = "weight * (sum(share) OVER (PARTITION BY group_id) - share) AS inflow"
    agg_exprs = (
        "sum(inflow) AS inflow",
        "max(share) AS before",
        "max(before) AS older",
    )
    per_member = joined_df.selectExpr("*", inflow_sql).groupBy(
        "member_id", "strength", "seats"
    )
    return per_member.agg(*map(F.expr, agg_exprs))


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    omega = 2.0
    while True:
        omega = 1 / (1 - spectral_radius**2 * omega / 4)
        yield omega


def _error_bound(teleport: str, damping: float, typical_share: float) -> str:
    """Build SQL that bounds every member's relative error from the last unaccelerated residual.

    An iteration is linear with non-negative coefficients. So if no residual exceeds some fraction
    of the teleport term plus ``(1 - damping) * slack``, no error exceeds that fraction of the
    solution plus ``slack``. Any slack is valid, but hubs need some as their teleport term is tiny.
    """
    slack = typical_share / 4
    fraction = f"max(abs(plain - before) / ({teleport} + {(1 - damping) * slack!r}D))"
    min_share = f"(min(plain) - {fraction} * {slack!r}D) / (1 + {fraction})"
    return f"{fraction} * (1 + {slack!r}D / greatest({min_share}, min({teleport})))"
