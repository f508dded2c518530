"""Exact co-occurrence counts without enumerating all pairs in large groups.

Groups with identical members are merged first. Small groups produce a bounded number of pairs per
member. Among large groups, each member's largest is its *primary group* (the ``home`` column). No
pairs are generated for a member in its primary group; that group's contribution is joined onto
pairs found elsewhere. A million-member group with no overlap therefore costs a million rows. Pairs
are enumerated only for members shared between large groups, in tiles distributed across all tasks.

To count partners, members of exactly the same large groups are aggregated into a *cohort* (the
``circle`` column). Two groups that share a million members thus reduce to at most three cohorts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.operators.sizing import broadcast_if_small
from presslake.operators.staging import stage, stage_with_metrics

LARGE_GROUP_THRESHOLD = 32
_MEMBERS_PER_TILE = 64

# Salt missing primary groups with a negative per-member id, so null does not become a hot key.
_SALTED_PRIMARY_GROUP = f"coalesce(home, -1 - pmod(hash(member), {1 << 30}))"


class Groups:
    """A staged table of the distinct, non-empty string sets in the array column ``members``.

    Each set in ``table`` has a ``group_id``, a ``size``, a ``weight`` (the number of input rows
    with exactly that set), and the sums of ``measures`` over those rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        members: str,
        measures: Sequence[str] = (),
        large_group_threshold: int = LARGE_GROUP_THRESHOLD,
    ):
        merged = (
            rows.groupBy(F.expr(f"sort_array(array_distinct({members})) AS members"))
            .agg(
                F.expr("count(*) AS weight"),
                *(F.expr(f"sum({m}) AS {m}") for m in measures),
            )
            .selectExpr(
                "*",
                "size(members) AS size",
                "monotonically_increasing_id() AS group_id",
            )
        )
        self.table, metrics = stage_with_metrics(
            merged.filter("size > 0"), "groups", most="max(size)"
        )
        self._sums = ("weight", *measures)
        self._small = self.table.filter(f"size <= {large_group_threshold}")
        self._crowded = self.table.filter(f"size > {large_group_threshold}")
        self._any_crowded = (metrics["most"] or 0) > large_group_threshold

    def seats(self) -> DataFrame:
        """Return one row per group and ``member``, with the group's id, size and weight."""
        return _explode_memberships(self.table)

    def shared_pairs(self, at_least: int) -> DataFrame:
        """Return pairs ``member < other`` whose shared groups have total weight >= ``at_least``.

        Each pair includes its summed weight and measures. A group that meets the threshold alone
        is never a primary group, so every qualifying pair is generated from a non-primary group.
        Members with a total weight below ``at_least`` cannot qualify and are pruned from the large
        groups first.
        """
        tiles = self._small.selectExpr("members AS visitors", "members", *self._sums)
        primary_groups = None
        if self._any_crowded:
            large_groups = self._crowded_with_members_of(at_least)
            memberships = _explode_memberships(large_groups)
            if at_least > 1:
                primary_groups = _assign_primary_groups(
                    _explode_memberships(
                        large_groups.filter(f"weight < {int(at_least)}")
                    )
                )
                primary_memberships = broadcast_if_small(
                    primary_groups.selectExpr("member", "home AS group_id")
                )
                memberships = memberships.join(
                    primary_memberships, ["member", "group_id"], "anti"
                )
            tiles = tiles.union(
                _tile_groups(memberships, large_groups).select(*tiles.columns)
            )
        pairs = (
            _links(tiles, *self._sums)
            .filter("member < other")
            .groupBy("member", "other")
            .agg(*(F.expr(f"sum({name}) AS {name}") for name in self._sums))
        )
        if primary_groups is not None:
            totals = (
                f"coalesce({c} + at_home.{c}, {c}, at_home.{c}) AS {c}"
                for c in self._sums
            )
            pairs = self._join_homes(pairs, primary_groups).selectExpr(
                "member", "other", *totals
            )
        return pairs.filter(f"weight >= {int(at_least)}")

    def partner_counts(self) -> DataFrame:
        """Count distinct co-occurring ``partners`` per ``member``, omitting members with none."""
        small_group_pairs = _links(
            self._small.selectExpr("members AS visitors", "members")
        ).distinct()
        partial_counts = small_group_pairs.selectExpr("member", "1L AS partners")
        if self._any_crowded:
            partial_counts = partial_counts.union(
                self._partners_in_crowds(small_group_pairs)
            )
        return partial_counts.groupBy("member").agg(F.expr("sum(partners) AS partners"))

    def _partners_in_crowds(self, small_group_pairs: DataFrame) -> DataFrame:
        """Return per-member partial counts of large-group partners not in ``small_group_pairs``."""
        memberships = _explode_memberships(self._crowded)
        primary_groups = _assign_primary_groups(memberships)
        cohort_sizes = (
            memberships.join(primary_groups, "member")
            .groupBy("group_id", "circle", "home")
            .count()
        )
        cohorts = stage(cohort_sizes, "circles")
        group_cohorts = cohorts.selectExpr("group_id AS home", "circle AS other_circle")
        secondary_pairs = _cooccurrences_outside_primary_group(cohorts).join(
            group_cohorts, ["home", "other_circle"], "anti"
        )
        secondary_pairs = stage(secondary_pairs.drop("home"), "visits")
        secondary_counts = secondary_pairs.groupBy("circle").agg(
            F.expr("sum(count) AS away")
        )
        member_counts = primary_groups.join(
            stage(secondary_counts, "reached"), "circle", "left"
        )

        pairs_with_cohorts = small_group_pairs.join(primary_groups, "member").join(
            primary_groups.selectExpr("member AS other", "circle AS other_circle"),
            "other",
        )
        primary_overlap = pairs_with_cohorts.join(
            group_cohorts, ["home", "other_circle"], "semi"
        ).select("member")
        secondary_overlap = pairs_with_cohorts.join(
            secondary_pairs, ["circle", "other_circle"], "semi"
        ).select("member")
        corrections = primary_overlap.union(secondary_overlap).selectExpr(
            "member", "-1L"
        )
        return member_counts.selectExpr("member", "size - 1 + coalesce(away, 0)").union(
            corrections
        )

    def _crowded_with_members_of(self, min_weight: int) -> DataFrame:
        """Return the large groups, keeping only members with total weight >= ``min_weight``."""
        if min_weight <= 1:
            return self._crowded
        totals = self.seats().groupBy("member").agg(F.expr("sum(weight) AS total"))
        eligible = stage(
            totals.filter(f"total >= {int(min_weight)}").select("member"), "members"
        )
        grouped = (
            _explode_memberships(self._crowded)
            .join(eligible, "member", "semi")
            .groupBy("group_id")
        )
        pruned = grouped.agg(
            F.expr("collect_list(member) AS members"), F.expr("count(*) AS size")
        )
        return stage(
            self._crowded.drop("members", "size").join(pruned, "group_id"), "groups"
        )

    def _join_homes(self, pairs: DataFrame, primary_groups: DataFrame) -> DataFrame:
        """Add the sums of the member's primary group as ``at_home`` if ``other`` belongs to it."""
        memberships = self._crowded.selectExpr(
            "group_id AS home",
            "explode(members) AS other",
            f"struct({', '.join(self._sums)}) AS at_home",
        )
        return (
            pairs.join(
                broadcast_if_small(primary_groups.select("member", "home")),
                "member",
                "left",
            )
            .withColumn("home", F.expr(_SALTED_PRIMARY_GROUP))
            .join(memberships, ["home", "other"], "left")
        )


def _explode_memberships(groups: DataFrame) -> DataFrame:
    return groups.selectExpr("explode(members) AS member", "group_id", "size", "weight")


def _assign_primary_groups(memberships: DataFrame) -> DataFrame:
    """Return each member's primary group (``home``), its ``size``, and a cohort id (``circle``).

    The cohort id is a hash of all the member's group ids.
    """
    hash_exprs = ", ".join(
        f"hex(bit_xor(xxhash64({seed}, group_id)))" for seed in (1, 2)
    )
    per_member = memberships.groupBy("member").agg(
        F.expr("max(struct(size, group_id AS home)) AS largest"),
        F.expr(f"concat_ws('-', {hash_exprs}) AS circle"),
    )
    return stage(per_member.select("member", "largest.*", "circle"), "homes")


def _cooccurrences_outside_primary_group(cohorts: DataFrame) -> DataFrame:
    """Pair each cohort with the other cohorts in its non-primary groups, including their sizes."""
    groups = cohorts.groupBy("group_id").agg(
        F.expr("collect_list(struct(circle, home, count)) AS members"),
        F.expr("count(*) AS size"),
    )
    memberships = groups.selectExpr("explode(members) AS member", "group_id", "size")
    pairs = _links(_tile_groups(memberships.filter("member.home != group_id"), groups))
    output_cols = (
        "member.circle",
        "member.home",
        "other.circle AS other_circle",
        "other.count",
    )
    return pairs.selectExpr(*output_cols).distinct()


def _tile_groups(memberships: DataFrame, groups: DataFrame) -> DataFrame:
    """Hash memberships into small tiles of members (``visitors``) and join each to its group."""
    tile = F.expr(f"pmod(hash(member), ceil(size / {_MEMBERS_PER_TILE})) AS tile")
    tiles = memberships.groupBy("group_id", tile).agg(
        F.expr("collect_list(member) AS visitors")
    )
    # Tiles are small but explode into many rows, so set the partition count explicitly.
    num_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return tiles.join(groups, "group_id").repartition(
        num_partitions, "group_id", "tile"
    )


def _links(tiles: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Cross each tile's ``visitors`` and ``members`` as ``(member, other)``, except self-pairs."""
    return (
        tiles.selectExpr("explode(visitors) AS member", "members", *passthrough_cols)
        .selectExpr("member", "explode(members) AS other", *passthrough_cols)
        .filter("member != other")
    )
