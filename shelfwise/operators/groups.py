"""Grouping and pair generation for co-occurring items, such as products in the same order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitmap_construct_agg,
    bitmap_count,
    ceil,
    col,
    collect_list,
    conv,
    count_if,
    desc,
    explode,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from shelfwise.operators.joins import (
    SALTS_PER_PARTITION,
    SkewJoiner,
    lookup_join,
    union_all,
)
from shelfwise.runtime.scratch import materialize
from shelfwise.runtime.session import shuffle_partitions

# Maximum number of a group's items collected into one array or paired by one task.
BLOCK_SIZE = 1024
PAIR_COLUMNS = ("item_a", "item_b")
# Number of bits in a Spark bitmap.
_BITMAP_BITS = 32_768


@dataclass(frozen=True)
class ItemGroups:
    """Groups of items, stored in two layouts so that large groups never overload a task.

    ``small`` has a row per ``group`` of at most ``BLOCK_SIZE`` entries, with its ``items`` as an
    array. ``large`` holds any remaining groups as a row per ``group`` and ``item``, with the item's
    occurrence count (``copies``) and the group's ``size``. The ``within`` columns, present in
    both, partition the rows into subsets that are processed independently.

    Pairs are returned as rows of the ``within`` columns, ``group``, ``item_a`` < ``item_b`` and
    ``copies``. Summed over a group, ``copies`` is the product of the two items' counts in it.
    """

    small: DataFrame
    large: DataFrame | None = None
    within: tuple[str, ...] = ()

    @classmethod
    def gather(
        cls,
        df: DataFrame,
        group_col: str,
        item_col: str,
        *,
        spread_by: str,
        drawn_from: DataFrame | None = None,
    ) -> ItemGroups:
        """Group the rows, eagerly counting them to identify the large groups.

        ``drawn_from`` is an optional superset of ``df`` that is cheaper to count.
        """
        group_counts = (
            (df if drawn_from is None else drawn_from).groupBy(group_col).count()
        )
        large_ids = materialize(
            group_counts.filter(col("count") > BLOCK_SIZE).select(
                col(group_col).alias("group")
            )
        )
        members = df.select(group_col, item_col, _unit_copy_count(), spread_by)
        members = members.toDF("group", "item", "copies", "entry")
        return cls._split(
            members, None if large_ids.isEmpty() else large_ids, (), "entry"
        )

    @classmethod
    def deferred(
        cls, df: DataFrame, group_col: str, item_col: str, *, drawn_from: DataFrame
    ) -> ItemGroups:
        """Group the rows like ``gather``, but lazily: large groups are found when the plan runs.

        Large groups are flagged in a bitmap by their hash. A small group with a colliding hash is
        treated as large, which doesn't affect the resulting pairs.
        """
        bit_index = pmod(F.hash(group_col), lit(_BITMAP_BITS))
        large_groups = (
            drawn_from.groupBy(group_col).count().filter(col("count") > BLOCK_SIZE)
        )
        bitmap = large_groups.agg(
            bitmap_construct_agg(bit_index.cast("long")).alias("bitmap")
        )

        def is_bit_set(position: Column) -> Column:
            byte = F.hex(substr("bitmap", shiftright(position, 3) + 1, lit(1)))
            return getbit(conv(byte, 16, 10).cast("int"), position % 8) == 1

        last_index = when(bitmap_count("bitmap") > 0, _BITMAP_BITS - 1)
        flags = bitmap.select(
            transform(sequence(lit(0), last_index), is_bit_set)
        ).scalar()
        members = df.select(
            group_col,
            item_col,
            _unit_copy_count(),
            get(flags, bit_index).eqNullSafe(True),
        )
        members = members.toDF("group", "item", "copies", "is_large")
        return cls._of(members.filter(~col("is_large")), members.filter("is_large"), ())

    def regroup(self, members: DataFrame, within: Sequence[str] = ()) -> ItemGroups:
        """Regroup a subset of the members, reusing the large group ids to avoid a recount."""
        large_ids = None
        if self.large is not None:
            large_ids = materialize(self.large.select("group").distinct())
        return self._split(members, large_ids, within, "item")

    def distinct(self) -> ItemGroups:
        """Deduplicate the items in each group."""
        small = self.small.withColumn("items", array_distinct("items"))
        large = (
            None
            if self.large is None
            else self.large.withColumn("copies", _unit_copy_count())
        )
        return replace(self, small=small, large=large)

    def with_pairs(self) -> ItemGroups:
        """Drop small groups that contain a single item."""
        return replace(self, small=self.small.filter(size("items") > 1))

    def stored(self) -> ItemGroups:
        """Materialize the groups for callers that read them several times."""
        large = None if self.large is None else materialize(self.large)
        return replace(self, small=materialize(self.small), large=large)

    def count(self) -> int:
        large_count = (
            0
            if self.large is None
            else self.large.select(*self._keys).distinct().count()
        )
        return self.small.count() + large_count

    def members(self) -> DataFrame:
        """Flatten to ``group``, ``item`` and ``copies``; small groups keep duplicate rows."""
        exploded = self.small.select(
            *self._keys, explode("items").alias("item"), _unit_copy_count()
        )
        return (
            exploded
            if self.large is None
            else exploded.unionByName(self.large.drop("size"))
        )

    def pairs(self) -> DataFrame:
        """Generate all item pairs in every group, for results that need the complete set."""
        sorted_groups = self.small.withColumn("items", sort_array("items"))
        exploded = sorted_groups.select(
            "*", posexplode("items").alias("place", "item_a")
        )
        later_items = F.slice("items", col("place") + 2, size("items"))
        all_pairs = exploded.select(
            *self._keys,
            "item_a",
            explode(later_items).alias("item_b"),
            _unit_copy_count(),
        )
        if self.large is not None:
            all_pairs = all_pairs.unionByName(self._tiled(self.large, self.large))
        return all_pairs.filter(col("item_a") < col("item_b"))

    def recurring_pairs(
        self, min_groups: int, also: DataFrame | None = None
    ) -> DataFrame:
        """Like ``pairs``, but may prune pairs that co-occur in fewer than ``min_groups`` groups.

        Each returned pair appears with every group it occurs in, as do the pairs given in
        ``also``.

        Uses prefix filtering: each item's ``min_groups - 1`` largest large groups are excluded
        from candidate generation. A pair that shares enough groups is still generated by the
        smallest of them, and the candidates are then looked up in the excluded groups. This
        avoids expanding a few very large groups into all their pairs.
        """
        if self.large is None:
            return self.pairs()
        excluded, included = self._largest_and_others(min_groups - 1)
        prefix_pairs = replace(self, large=included).pairs()
        pair_keys = (
            df.select(*self.within, *PAIR_COLUMNS)
            for df in (prefix_pairs, also)
            if df is not None
        )
        candidates = materialize(union_all(pair_keys).distinct())

        joiner = SkewJoiner(candidates, *PAIR_COLUMNS, spread_by=struct(*PAIR_COLUMNS))

        def find_excluded_pairs(
            side: str, other_side: str, partners: DataFrame
        ) -> DataFrame:
            with_groups = joiner.join(
                candidates,
                _suffix_member_columns(excluded, side),
                f"item_{side}",
                also_on=self.within,
            )
            matched = joiner.join(
                with_groups,
                _suffix_member_columns(partners, other_side),
                f"item_{other_side}",
                also_on=self._keys,
            )
            return self._as_pairs(matched)

        return union_all(
            [
                prefix_pairs,
                find_excluded_pairs("a", "b", self.large),
                find_excluded_pairs("b", "a", included),
            ]
        )

    def partner_counts(self, small_group_pairs: DataFrame) -> DataFrame:
        """Count the distinct items that share a group with each ``item``, as ``partners``.

        ``small_group_pairs`` has one row per ``item`` and ``partner`` that share a small group. An
        item's largest large group is counted by size, so only partners outside it are enumerated.
        """
        if self.large is None:
            return small_group_pairs.groupBy("item").agg(F.count("*").alias("partners"))
        largest, remaining = self._largest_and_others(1)
        remaining_pairs = self._tiled(remaining, self.large).select(*PAIR_COLUMNS)
        pairs = materialize(small_group_pairs.union(remaining_pairs).distinct())
        joiner = SkewJoiner(
            pairs, "item", "partner", spread_by=struct("item", "partner")
        )
        large_members = self.large.select("group", col("item").alias("partner"))
        with_largest = joiner.join(pairs, largest, "item", "left")
        outside_largest = joiner.join(
            with_largest, large_members, "partner", "left_anti", also_on=["group"]
        )
        return (
            outside_largest.select("item", lit(1).alias("partners"))
            .union(largest.select("item", col("size") - 1))
            .groupBy("item")
            .agg(F.sum("partners").alias("partners"))
        )

    @property
    def _keys(self) -> list[str]:
        return [*self.within, "group"]

    @classmethod
    def _split(
        cls,
        members: DataFrame,
        large_ids: DataFrame | None,
        within: Sequence[str],
        spread_by: str,
    ) -> ItemGroups:
        if large_ids is None:
            return cls._of(members, None, within)
        joiner = SkewJoiner(members, "group", spread_by=spread_by)
        small, large = (
            joiner.join(members, large_ids, "group", how) for how in ("anti", "semi")
        )
        return cls._of(small, large, within)

    @classmethod
    def _of(
        cls, small: DataFrame, large: DataFrame | None, within: Sequence[str]
    ) -> ItemGroups:
        keys = [*within, "group"]
        if large is not None:
            item_counts = large.groupBy(*keys, "item").agg(
                F.sum("copies").alias("copies")
            )
            large = _with_group_size(item_counts, keys)
        # Large groups are already filtered out, so no array is longer than BLOCK_SIZE.
        item_lists = small.groupBy(*keys).agg(collect_list("item").alias("items"))
        return cls(item_lists, large, tuple(within))

    def _largest_and_others(self, count: int) -> tuple[DataFrame, DataFrame]:
        """Split ``large`` into the rows for each item's ``count`` largest groups and the rest."""
        largest_first = Window.partitionBy(*self.within, "item").orderBy(
            desc("size"), "group"
        )
        ranked = self.large.withColumn("rank", row_number().over(largest_first))
        largest = materialize(ranked.filter(col("rank") <= count).drop("rank"))
        return largest, self.large.join(largest, [*self._keys, "item"], "left_anti")

    def _tiled(self, left: DataFrame, right: DataFrame) -> DataFrame:
        sizes = {"size_a": col("size"), "size_b": col("size")}
        return self._as_pairs(
            _block_join(left.withColumns(sizes), right.withColumns(sizes), self._keys)
        )

    def _as_pairs(self, joined: DataFrame) -> DataFrame:
        copies = col("copies_a") * col("copies_b")
        return joined.select(*self._keys, *PAIR_COLUMNS, copies.alias("copies"))


def generate_incremental_pairs(
    existing_df: DataFrame, new_df: DataFrame, group_col: str, item_col: str
) -> DataFrame:
    """Pair each new entry with the existing entries and the other new entries in its group.

    Existing entries are never paired with each other, so each new entry costs as many rows as its
    group has items.
    """

    def flag_entries(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(group_col, item_col, lit(is_new)).toDF(
            "group", "item", "is_new"
        )

    entries = flag_entries(existing_df, False).union(flag_entries(new_df, True))
    members = materialize(
        entries.groupBy(entries.columns).agg(F.count("*").alias("copies"))
    )
    sizes = members.groupBy("group").agg(count_if("is_new"), F.count("*"))
    with_sizes = lookup_join(
        members, sizes.toDF("group", "size_a", "size_b"), "group", spread_by="item"
    )
    a, b = map(col, PAIR_COLUMNS)
    return (
        _block_join(with_sizes.filter("is_new").drop("is_new"), with_sizes, ["group"])
        .filter(when(col("is_new"), a < b).otherwise(a != b))
        .select("group", least(a, b), greatest(a, b), col("copies_a") * col("copies_b"))
        .toDF("group", *PAIR_COLUMNS, "copies")
    )


def symmetrize_pairs(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Emit each pair in both directions, with its items renamed to ``src_col`` and ``dst_col``."""
    a, b = map(col, PAIR_COLUMNS)
    directions = (
        struct(src.alias(src_col), dst.alias(dst_col)) for src, dst in ((a, b), (b, a))
    )
    return pairs.select(inline(array(*directions)), "*").drop(*PAIR_COLUMNS)


def join_item_attributes(
    pairs: DataFrame, attributes: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Join ``attributes``, keyed by ``item``, to both sides of a pair, suffixed ``_a`` and ``_b``.

    An item in many groups is also in many pairs, which skews the join. These hot keys are detected
    from ``occurrences``, a cheap DataFrame with an ``item`` row per group membership.
    """
    join_keys = occurrences.select("item", "item").toDF(*PAIR_COLUMNS)
    joiner = SkewJoiner(join_keys, *PAIR_COLUMNS, spread_by=struct(*PAIR_COLUMNS))
    for side in "ab":
        columns = (f"{name}_{side}" for name in attributes.columns)
        pairs = joiner.join(pairs, attributes.toDF(*columns), f"item_{side}")
    return pairs


def _block_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Cross join each group's ``size_a`` left members with its ``size_b`` right members.

    Members are hashed into blocks, and each pair of blocks forms a separate join key.
    """
    join_keys = [*keys, "block_a", "block_b"]
    num_blocks = {side: ceil(col(f"size_{side}") / BLOCK_SIZE) for side in "ab"}

    def replicate_blocks(
        members: DataFrame, this_side: str, other_side: str
    ) -> DataFrame:
        replicated = (
            members.filter(num_blocks[other_side] > 0)
            .withColumn(
                f"block_{this_side}", pmod(xxhash64("item"), num_blocks[this_side])
            )
            .withColumn(
                f"block_{other_side}",
                explode(sequence(lit(0), num_blocks[other_side] - 1)),
            )
        )
        # The input looks small but expands in the join, so Spark must not coalesce or broadcast it.
        num_partitions = shuffle_partitions(members.sparkSession)
        return (
            _suffix_member_columns(replicated, this_side)
            .repartition(num_partitions, *join_keys)
            .hint("merge")
        )

    return replicate_blocks(left, "a", "b").join(
        replicate_blocks(right, "b", "a"), join_keys
    )


def _suffix_member_columns(members: DataFrame, suffix: str) -> DataFrame:
    renames = {name: f"{name}_{suffix}" for name in ("item", "copies")}
    return members.drop("size", "size_a", "size_b").withColumnsRenamed(renames)


def _with_group_size(members: DataFrame, keys: list[str]) -> DataFrame:
    """Add the ``size`` of each row's group, salting the aggregation and join to avoid skew."""
    num_salts = shuffle_partitions(members.sparkSession) * SALTS_PER_PARTITION
    salted = members.withColumn("salt", pmod(F.hash("item"), lit(num_salts)))
    partial_counts = salted.groupBy(*keys, "salt").agg(F.count("copies").alias("size"))
    sizes = partial_counts.withColumn(
        "size", F.sum("size").over(Window.partitionBy(*keys))
    )
    return salted.join(sizes, [*keys, "salt"]).drop("salt")


def _unit_copy_count() -> Column:
    return lit(1).cast("long").alias("copies")
