"""Exact Jaccard similarity between sets, without a cross join.

Sets are given as distinct rows of ``set_id`` and ``member`` and are never collected into arrays.
"""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from eventlake.operators.joins import lookup, tiled_join
from eventlake.operators.ranking import top_n_per_key
from eventlake.scratch import materialize
from eventlake.session import get_shuffle_partitions

# Members of more sets than this are hot and are excluded from the pairwise self-join.
HOT_MEMBER_THRESHOLD = 256

# Hot members are bucketed into frequency tiers, with this ratio between consecutive tiers.
TIER_RATIO = 8

_OTHER_SIDE_ALIASES = {
    "set_id": "other_id",
    "size": "other_size",
    "twins": "other_twins",
    "unseen": "other_unseen",
}
_PAIR_COLUMNS = ["set_id", "size", "other_id", "other_size"]
_EPSILON = 1e-9


def to_set_memberships(df: DataFrame, set_id_col: str, member_col: str) -> DataFrame:
    """Convert two columns of ``df`` to the distinct ``(set_id, member)`` rows this module uses."""
    return df.select(
        col(set_id_col).alias("set_id"), col(member_col).alias("member")
    ).distinct()


def find_nearest_sets(
    memberships: DataFrame,
    limit: int,
    min_shared: int = 1,
    busy_member: int = HOT_MEMBER_THRESHOLD,
    tier_ratio: float = TIER_RATIO,
) -> DataFrame:
    """Find each set's ``limit`` nearest neighbours that share at least ``min_shared`` members.

    Returns ``set_id``, its ``size``, ``place``, ``other_id``, ``shared`` and ``similarity``; ties
    go to the smaller id. Members of at most ``busy_member`` sets use a self-join, with bounded cost
    per row. Hot members are also counted exactly, by ``_add_hot_member_overlaps``.
    """
    membership_stats = materialize(
        _with_counts(memberships, min_shared).filter(col("popularity") > 1)
    )
    is_hot = col("popularity") > busy_member
    cold_memberships = (
        membership_stats.filter(~is_hot)
        .drop("popularity")
        .repartition(get_shuffle_partitions(memberships.sparkSession), "member")
    )
    canonical_pairs = (
        cold_memberships.join(
            cold_memberships.withColumnsRenamed(_OTHER_SIDE_ALIASES), "member"
        )
        .filter(col("set_id") < col("other_id"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
    )
    swapped_cols = [
        col(name).alias(alias)
        for name, alias in zip(_PAIR_COLUMNS[2:] + _PAIR_COLUMNS[:2], _PAIR_COLUMNS)
    ]
    pairs = canonical_pairs.select(
        inline(array(struct(*_PAIR_COLUMNS), struct(*swapped_cols))), "shared"
    )
    tier = ceil(log(float(tier_ratio), col("popularity") / busy_member))
    hot_memberships = membership_stats.filter(is_hot).withColumn("tier", tier)
    if tiers := [
        row.tier for row in hot_memberships.select("tier").distinct().collect()
    ]:
        pairs = _add_hot_member_overlaps(
            pairs, hot_memberships, sorted(tiers, reverse=True), limit, min_shared
        )
    scored_pairs = pairs.filter(col("shared") >= min_shared).withColumn(
        "similarity", _jaccard()
    )
    top_pairs = top_n_per_key(
        scored_pairs, ["set_id"], [desc("similarity"), "other_id"], limit
    )
    return top_pairs.select(
        "set_id", "size", "place", "other_id", "shared", "similarity"
    )


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with a ``similarity`` of at least ``threshold``, smaller id first.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). With members sorted by ascending frequency, the prefixes of two similar sets
    must overlap, so frequent members rarely generate candidates and there are no false negatives.
    """
    membership_stats = materialize(_with_counts(memberships, min_size))
    suffix_size = F.sum("members").over(
        Window.partitionBy("set_id").orderBy(desc("popularity"))
    )
    overlap_bounds = (
        membership_stats.groupBy("set_id", "popularity")
        .agg(count("*").alias("members"))
        .select("set_id", "popularity", suffix_size.alias("unseen"))
    )
    # `unseen` is an upper bound on the overlap of two sets if this is their first common member.
    bounded_memberships = lookup(
        membership_stats.filter(col("popularity") > 1),
        overlap_bounds,
        ["set_id", "popularity"],
    )
    size = col("size")
    other_size = col("other_size")
    max_overlap = col("unseen")
    overlap_ratio = threshold / (1 + threshold)
    probe_prefixes = materialize(
        bounded_memberships.filter(max_overlap >= threshold * size - _EPSILON).drop(
            "popularity"
        )
    )
    index_prefixes = probe_prefixes.filter(
        max_overlap >= 2 * overlap_ratio * size - _EPSILON
    )
    candidates = (
        tiled_join(
            index_prefixes,
            probe_prefixes.withColumnsRenamed(_OTHER_SIDE_ALIASES),
            "member",
        )
        .filter(
            (
                (size < other_size)
                | ((size == other_size) & (col("set_id") < col("other_id")))
            )
            & (
                least(max_overlap, "other_unseen")
                >= overlap_ratio * (size + other_size) - _EPSILON
            )
        )
        .select(*_PAIR_COLUMNS)
        .distinct()
    )
    members = membership_stats.select("set_id", "member")
    return (
        candidates.join(members, "set_id")
        .join(
            members.withColumnsRenamed(_OTHER_SIDE_ALIASES),
            ["other_id", "member"],
            "left_semi",
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
        .select(
            least("set_id", "other_id").alias("set_id"),
            greatest("set_id", "other_id").alias("other_id"),
            _jaccard().alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def _with_counts(memberships: DataFrame, min_size: int) -> DataFrame:
    """Drop sets below ``min_size``, then add set ``size`` and member frequency (``popularity``)."""
    set_sizes = memberships.groupBy("set_id").agg(count("*").alias("size"))
    eligible = lookup(
        memberships, set_sizes.filter(col("size") >= min_size), ["set_id"]
    )
    return lookup(
        eligible,
        eligible.groupBy("member").agg(count("*").alias("popularity")),
        ["member"],
    )


def _add_hot_member_overlaps(
    pairs: DataFrame,
    hot_memberships: DataFrame,
    tiers: Sequence[int],
    limit: int,
    min_shared: int,
) -> DataFrame:
    """Add hot-member overlap counts to ``pairs``, plus candidates that share only hot members.

    Sets are equivalent in a tier if they have the same members in it and in all hotter tiers.
    Overlaps are counted between groups of equivalent sets, so a member of a million sets yields one
    group instead of a million squared pairs. ``tiers`` must be ordered hottest first, so that the
    many lower-tier members, which distinguish most sets, do not fragment the hotter tiers' groups.
    """
    set_groups = _group_equivalent_sets(hot_memberships, tiers)
    overlaps_by_tier = []
    for depth, tier in enumerate(tiers):
        group_cols = [_group_column_name(level) for level in range(depth + 1)]
        tier_sets = set_groups.filter(isnotnull(group_cols[-1]))
        representatives = tier_sets.filter(col("set_id") == col(group_cols[-1]))
        members = lookup(
            hot_memberships.filter(col("tier") == tier).drop("size"),
            representatives,
            ["set_id"],
        )
        # Overlap counts are final in the last and largest tier, so materialize only the group pairs
        # that reach min_shared or are needed by an existing pair of sets.
        required_pairs = None
        if tier == tiers[-1]:
            required_pairs = pairs = materialize(_with_group_ids(pairs, set_groups))
        group_overlaps = _add_tier_overlaps(
            _count_group_overlaps(members, group_cols, required_pairs), overlaps_by_tier
        )
        meets_min_shared = col("shared") >= min_shared
        tier_overlaps = materialize(
            group_overlaps
            if required_pairs is None
            else group_overlaps.filter(meets_min_shared | col("asked"))
        )
        eligible_overlaps = _symmetrize_overlaps(
            tier_overlaps.filter(meets_min_shared), group_cols[-1]
        )
        candidates = _generate_candidate_pairs(
            tier_sets.withColumn("twins", col(group_cols[-1])), eligible_overlaps, limit
        )
        candidates = candidates.withColumn("shared", lit(0))
        pairs = pairs.unionByName(
            candidates
            if required_pairs is None
            else _with_group_ids(candidates, set_groups)
        )
        overlaps_by_tier.append(
            tier_overlaps.select(group_cols[-1], f"other_{group_cols[-1]}", "own")
        )
    pair_keys = [name for name in pairs.columns if name != "shared"]
    all_pairs = pairs.groupBy(*pair_keys).agg(F.sum("shared").alias("shared"))
    return _add_tier_overlaps(all_pairs, overlaps_by_tier).select(
        *_PAIR_COLUMNS, "shared"
    )


def _group_column_name(depth: int) -> str:
    return f"twins_{depth}"


def _group_equivalent_sets(
    hot_memberships: DataFrame, tiers: Sequence[int]
) -> DataFrame:
    """Assign each set a group id per tier: the smallest ``set_id`` among its equivalent sets.

    The group id is null if the set has no members in that tier.
    """
    fingerprints = array(*map(_fingerprint, tiers)).alias("prints")
    set_groups = materialize(
        hot_memberships.groupBy("set_id", "size").agg(fingerprints)
    )
    for depth in range(len(tiers)):
        keyed_sets = set_groups.withColumn("so_far", F.slice("prints", 1, depth + 1))
        group_ids = (
            keyed_sets.filter(col("prints")[depth]["members"] > 0)
            .groupBy("so_far")
            .agg(F.min("set_id").alias(_group_column_name(depth)))
        )
        set_groups = materialize(
            lookup(keyed_sets, group_ids, ["so_far"], "left").drop("so_far")
        )
    return set_groups.drop("prints")


def _with_group_ids(pairs: DataFrame, set_groups: DataFrame) -> DataFrame:
    group_ids = set_groups.drop("size")
    other_group_ids = group_ids.toDF(
        "other_id", *[f"other_{name}" for name in group_ids.columns[1:]]
    )
    return lookup(
        lookup(pairs, group_ids, ["set_id"], "left"),
        other_group_ids,
        ["other_id"],
        "left",
    )


def _symmetrize_overlaps(overlaps: DataFrame, group_col: str) -> DataFrame:
    """Emit each group pair in both directions as ``twins``, ``other_twins`` and ``shared``."""
    sides = col(group_col), col(f"other_{group_col}")
    directed_pairs = [
        struct(a.alias("twins"), b.alias("other_twins")) for a, b in permutations(sides)
    ]
    return overlaps.select(inline(array_distinct(array(*directed_pairs))), "shared")


def _fingerprint(tier: int) -> Column:
    """Aggregate a set's members in one tier into a count and a 128-bit hash."""
    in_tier = col("tier") == tier

    def hash_members(seed: int) -> Column:
        return bit_xor(when(in_tier, xxhash64(lit(seed), "member")).otherwise(0))

    return struct(
        count_if(in_tier).alias("members"),
        hash_members(1).alias("first"),
        hash_members(2).alias("second"),
    )


def _count_group_overlaps(
    members: DataFrame, group_cols: Sequence[str], required_pairs: DataFrame | None
) -> DataFrame:
    """Count each group pair's shared members in this tier as ``own``, smaller group id first.

    Group pairs referenced by the set pairs in ``required_pairs`` are flagged as ``asked``.
    """
    other_cols = [f"other_{name}" for name in group_cols]
    left = members.select("member", *group_cols)
    group_pairs = tiled_join(left, left.toDF("member", *other_cols), "member")
    group_pairs = group_pairs.select(
        *group_cols, *other_cols, lit(False).alias("asked")
    )
    if required_pairs is not None:
        for column_order in ([*group_cols, *other_cols], [*other_cols, *group_cols]):
            group_pairs = group_pairs.union(
                required_pairs.select(*column_order, lit(True))
            )
    return (
        group_pairs.filter(col(group_cols[-1]) <= col(other_cols[-1]))
        .groupBy(*group_cols, *other_cols)
        .agg(count_if(~col("asked")).alias("own"), F.max("asked").alias("asked"))
        .filter(col("own") > 0)
        .withColumn("shared", col("own"))
    )


def _add_tier_overlaps(
    pairs: DataFrame, overlaps_by_tier: Sequence[DataFrame]
) -> DataFrame:
    """Increment each pair's ``shared`` count by its overlap in each of the given tiers."""
    for depth, tier_overlaps in enumerate(overlaps_by_tier):
        group = col(_group_column_name(depth))
        other_group = col(f"other_{_group_column_name(depth)}")
        both_in_tier = group.isNotNull() & other_group.isNotNull()
        join_keys = {
            "_one": when(both_in_tier, least(group, other_group)),
            "_two": greatest(group, other_group),
        }
        joined = lookup(
            pairs.withColumns(join_keys),
            tier_overlaps.toDF(*join_keys, "_more"),
            list(join_keys),
            "left",
        )
        shared_count = col("shared") + coalesce("_more", lit(0))
        pairs = joined.withColumn("shared", shared_count).select(pairs.columns)
    return pairs


def _generate_candidate_pairs(
    set_groups: DataFrame, overlaps: DataFrame, limit: int
) -> DataFrame:
    """Generate set pairs that could rank in the top ``limit`` based on group ``overlaps`` alone.

    For a given overlap, the smallest sets are the most similar. Only the ``limit`` smallest are
    therefore needed, plus one to allow for a self-match.
    """
    set_groups = set_groups.select("set_id", "size", "twins")
    smallest_sets = top_n_per_key(
        set_groups, ["twins"], ["size", "set_id"], limit + 1
    ).drop("place")
    candidates = lookup(
        overlaps, smallest_sets.withColumnsRenamed(_OTHER_SIDE_ALIASES), ["other_twins"]
    )
    top_candidates = top_n_per_key(
        candidates, ["twins", "shared"], ["other_size", "other_id"], limit + 1
    )
    pairs = lookup(
        set_groups, top_candidates.select("twins", "other_id", "other_size"), ["twins"]
    )
    return pairs.filter(col("set_id") != col("other_id")).select(*_PAIR_COLUMNS)


def _jaccard() -> Column:
    return col("shared") / (col("size") + col("other_size") - col("shared"))
