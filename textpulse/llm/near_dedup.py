"""Near-duplicate detection: MinHash LSH banding, candidate verification, and connected components.

1. Documents with identical shingle sets are deduplicated first, so exact copies add no further cost.
2. Each signature band maps to a bucket, whose smallest id is its *pivot*. Buckets with the same pivot form a
   *group*. Any two documents that share a bucket therefore share a group, and a text is shuffled once for each of
   its few pivots rather than once per band.
3. Groups are split into blocks of bounded size. Each task filters a block's candidates by signature, verifies them
   on the full shingle sets and returns a spanning forest rather than all matching pairs.
4. In a multi-block group, members still outside the largest (main) component are *outliers*, flagged as ``stray``.
   They are compared with the other members one block pair at a time, so no candidate is skipped.
5. Shared boilerplate fills groups with outliers that are not duplicates. When outliers span multiple blocks, the
   shingles that each one shares with no other component are counted first. This gives an upper bound on its overlap
   with any candidate, which prunes whole blocks of pairs in linear time without losing a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from textpulse.llm.components import find_connected_components
from textpulse.llm.corpus import doc_id, filter_kept_rows, text_hash, sanitize_text
from textpulse.llm.minhash import MinHash
from textpulse.operators.joins import salted_join_with_counts, prefilter_by_keys
from textpulse.operators.staging import repartition_if_small, stage, stage_with_metrics

SHINGLES_PER_BLOCK = 250_000
# Per-row overhead, measured in shingles. Limits the row count of a block of short texts.
ROW_SHINGLES = 250
MEMBER_COLUMNS = ["doc_id", "text_hash"]
# Member categories of a multi-block group, in block order: outliers that may match any member, outliers with too
# many exclusive shingles to match each other, and the main component.
SIDES = COMMON, PECULIAR, MAIN = "common", "peculiar", "main"


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``), with the class of near duplicates that it is in.

    The columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links reach, its own
    included), ``kept`` (whether that is its own) and ``text_hash``. No link is false, and one is missed with at most
    ``minhash.miss_probability``. ``block_shingles`` sizes the tasks' blocks.

    A null or wordless text is linked with nothing. So is a row with a null id, whose component is null and which
    is kept. Rows that share an id are one node, with the links of all their texts.
    """
    sketched = repartition_if_small(docs.select("doc_id", "text")).withColumn(
        "sketch", minhash.sketch(sanitize_text())
    )
    sketches = stage(sketched.select(doc_id(), text_hash(), "sketch.*"))
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    distinct_sets = stage(
        valid_sketches.groupBy("digest", "n_shingles", "signature").agg(
            F.min("doc_id").alias("doc_id"),
            min_by("text_hash", "doc_id").alias("text_hash"),
            F.count("*").alias("copies"),
        )
    )
    edges = _SimilarityJoin(docs, distinct_sets, minhash, block_shingles).links()
    components = find_connected_components(
        edges.union(_link_identical_sets(valid_sketches, distinct_sets))
    )
    component = coalesce("component", "doc_id")
    return sketches.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` keeps, deduplicated by id and text."""
    return filter_kept_rows(docs, near_duplicates(docs, minhash))


def _link_identical_sets(sketches: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    duplicate_sets = distinct_sets.filter(col("copies") > 1).select(
        "digest", col("doc_id").alias("root"), "copies"
    )
    duplicates = salted_join_with_counts(
        sketches.select("digest", "doc_id"),
        duplicate_sets,
        "digest",
        "doc_id",
        size="copies",
    )
    return duplicates.select("doc_id", "root")


class _SimilarityJoin:
    """Finds near-duplicate edges between the distinct shingle sets of a corpus."""

    def __init__(
        self,
        docs: DataFrame,
        distinct_sets: DataFrame,
        minhash: MinHash,
        block_shingles: int,
    ):
        self._docs = docs
        self._sets = distinct_sets
        self._minhash = minhash
        self._block_shingles = block_shingles

    def links(self) -> DataFrame:
        """Return id pairs that yield the same connected components as the full set of verified matches."""
        members = self._members()
        group_sizes = members.groupBy("group").agg(
            F.count("*").alias("size"), self._blocks(lit(True)).alias("blocks")
        )
        groups, metrics = stage_with_metrics(
            group_sizes, crowded=count_if(col("blocks") > 1)
        )
        members = salted_join_with_counts(
            members, groups, "group", "doc_id", size="size"
        )
        all_blocks = sequence(lit(0), col("blocks") - 1)
        blocks = when(col("doc_id") == col("group"), all_blocks).otherwise(
            array(_assign_block("blocks"))
        )
        edges = self._compare(
            members.withColumns({"node": col("doc_id"), "tiles": blocks})
        )
        if not metrics["crowded"]:
            return edges
        components = find_connected_components(edges)
        return components.union(
            self._links_of_strays(members.filter(col("blocks") > 1), components)
        )

    def _members(self) -> DataFrame:
        """Return one row for each distinct shingle set and candidate group it belongs to."""
        bucket = explode(self._minhash.buckets(col("signature"))).alias("bucket")
        doc_buckets = self._sets.select("doc_id", bucket)
        buckets = doc_buckets.groupBy("bucket").agg(
            F.min("doc_id").alias("group"), F.count("*").alias("size")
        )
        candidates = salted_join_with_counts(
            doc_buckets,
            stage(buckets.filter(col("size") > 1)),
            "bucket",
            "doc_id",
            size="size",
        )
        groups = candidates.groupBy("doc_id").agg(collect_set("group").alias("groups"))
        members = groups.join(self._sets, "doc_id")
        return stage(
            members.select(
                *MEMBER_COLUMNS, "n_shingles", explode("groups").alias("group")
            )
        )

    def _links_of_strays(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Compare each group's outliers with their candidates, merging groups that share a main component."""
        labeled = members.join(components, col("doc_id") == col("node"), "left")
        labeled = stage(
            labeled.select(
                "group",
                *MEMBER_COLUMNS,
                "n_shingles",
                coalesce("component", "doc_id").alias("node"),
            )
        )
        main_components = (
            labeled.groupBy("group", "node")
            .count()
            .groupBy("group")
            .agg(
                F.max(struct("count", "node"))["node"].alias("main"),
                F.sum("count").alias("size"),
            )
        )
        merged = salted_join_with_counts(
            labeled, stage(main_components), "group", "doc_id", size="size"
        )
        merged = stage(
            merged.select(
                col("main").alias("group"), *MEMBER_COLUMNS, "n_shingles", "node"
            ).distinct()
        )
        classified = self._with_sides(merged)
        block_counts = [self._blocks(col("side") == side).alias(side) for side in SIDES]
        groups = classified.groupBy("group").agg(
            F.count("*").alias("size"), *block_counts
        )
        groups_with_outliers = stage(groups.filter(col(COMMON) + col(PECULIAR) > 0))
        candidates = salted_join_with_counts(
            classified, groups_with_outliers, "group", "doc_id", size="size"
        )
        return self._compare(candidates.withColumn("tiles", _block_pairs()))

    def _with_sides(self, members: DataFrame) -> DataFrame:
        """Add the ``side`` column and prune outliers that share too few shingles to match any other node.

        At Jaccard threshold ``t``, the intersection must cover at least a fraction ``t`` of each set, and at least
        ``2t / (1 + t)`` of the smaller one. A single block of outliers is cheaper to compare directly than to prune.
        """
        is_outlier = col("node") != col("group")
        side = when(is_outlier, COMMON).otherwise(MAIN)
        group_sizes = members.groupBy("group").agg(
            F.count("*").alias("size"), (self._blocks(is_outlier) > 1).alias("wide")
        )
        groups, metrics = stage_with_metrics(group_sizes, wide=count_if("wide"))
        if not metrics["wide"]:
            return members.withColumn("side", side)
        flagged = salted_join_with_counts(
            members, groups, "group", "doc_id", size="size"
        )
        wide_members = stage(
            flagged.filter("wide")
            .groupBy(*MEMBER_COLUMNS, "node")
            .agg(bool_or(is_outlier).alias("stray"))
        )
        size = col("n_shingles")
        percent = self._minhash.percent
        max_overlap = size - coalesce(
            when(col("wide") & is_outlier, col("private")), lit(0)
        )
        side = when(
            (100 + percent) * max_overlap < 2 * percent * size, PECULIAR
        ).otherwise(side)
        candidates = flagged.join(
            self._private_shingles(wide_members), MEMBER_COLUMNS, "left"
        ).filter(100 * max_overlap >= percent * size)
        return stage(candidates.select(*members.columns, side.alias("side")))

    def _private_shingles(self, members: DataFrame) -> DataFrame:
        """Count the shingles of each outlier (``stray``) that appear in no member of another ``node``."""
        shingles = self._minhash.shingles(col("text")).alias("shingles")
        shingle_sets = stage(
            members.join(self._texts(members), MEMBER_COLUMNS).select(
                *members.columns, shingles
            )
        )
        doc_shingles = shingle_sets.select(
            *members.columns, explode("shingles").alias("shingle")
        )
        shingle_stats = doc_shingles.groupBy("shingle").agg(
            count_if("stray").alias("size"),
            (F.min("node") == F.max("node")).alias("in_one_node"),
        )
        exclusive_shingles = stage(
            shingle_stats.filter(col("in_one_node") & (col("size") > 0))
        )
        joined = salted_join_with_counts(
            doc_shingles.filter("stray"),
            exclusive_shingles,
            "shingle",
            "doc_id",
            size="size",
        )
        return joined.groupBy(*MEMBER_COLUMNS).agg(F.count("*").alias("private"))

    def _texts(self, members: DataFrame) -> DataFrame:
        """Return the deduplicated texts of the staged ``members``. The result may include other documents."""
        texts = prefilter_by_keys(
            self._docs.select(doc_id(), "text"), members, "doc_id"
        )
        return texts.select("doc_id", text_hash(), sanitize_text()).dropDuplicates(
            MEMBER_COLUMNS
        )

    def _compare(self, members: DataFrame) -> DataFrame:
        """Replicate each member's text and signature to its ``tiles``, and find edges between nodes in each tile."""
        assignments = stage(members.select(*MEMBER_COLUMNS, "node", "group", "tiles"))
        signatures = prefilter_by_keys(self._sets, assignments, "doc_id").select(
            *MEMBER_COLUMNS, "signature"
        )
        minhash = self._minhash
        return (
            assignments.join(signatures, MEMBER_COLUMNS)
            .join(self._texts(assignments), MEMBER_COLUMNS)
            .select(
                "group", explode("tiles").alias("tile"), "node", "signature", "text"
            )
            .groupBy("group", "tile")
            .applyInArrow(
                lambda block: minhash.spanning_links(block), "node long, root long"
            )
        )

    def _blocks(self, condition: Column) -> Column:
        """Return the number of blocks needed for the group members that satisfy ``condition``."""
        total_size = F.sum(
            when(condition, col("n_shingles") + ROW_SHINGLES).otherwise(0)
        )
        return least(ceil(total_size / self._block_shingles), count_if(condition))


def _block_pairs() -> Column:
    """Return a member's block pair ids. Blocks are paired across sides, and within the ``COMMON`` side."""

    def select_by_side(*values: Column) -> Column:
        return coalesce(
            *[when(col("side") == side, value) for side, value in zip(SIDES, values)]
        )

    def make_range(first: Column, count: Column) -> Column:
        return transform(
            array_repeat(first.cast("long"), count.cast("int")),
            lambda start, index: start + index,
        )

    n_common, n_peculiar, n_main = map(col, SIDES)
    zero = lit(0)
    main_start = n_common + n_peculiar
    n_blocks = n_common + n_peculiar + n_main
    block = select_by_side(
        _assign_block(COMMON),
        n_common + _assign_block(PECULIAR),
        main_start + _assign_block(MAIN),
    )
    paired_blocks = select_by_side(
        make_range(zero, n_blocks),
        concat(make_range(zero, n_common), make_range(main_start, n_main)),
        make_range(zero, main_start),
    )
    return transform(
        paired_blocks,
        lambda other: least(block, other) * n_blocks + greatest(block, other),
    )


def _assign_block(block_count_col: str) -> Column:
    """Hash a member to a block, salted by group so that groups with the same members connect each other's blocks."""
    return pmod(xxhash64("doc_id", "group"), greatest(col(block_count_col), lit(1)))
