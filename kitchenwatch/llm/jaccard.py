"""An exact Jaccard self-join of documents on their sets of word shingles.

Identical sets are deduplicated to one representative before the join. Candidate pairs are generated
in size-banded tiles (`tiles`) and pruned with an upper bound on overlap from the bit counts of
hashed bitmaps. The few that remain are verified by intersecting their sorted arrays. No step
introduces false negatives.

Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle has
one shingle; a null text or one without words has none and matches nothing. Shingles are compared by
64-bit hashes. Every row is a document, even if its id is null or duplicated, and columns other than
the id and the text are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)

from kitchenwatch.llm import shingles, tiles
from kitchenwatch.llm.components import connected_components
from kitchenwatch.llm.rows import (
    filter_by_verdicts,
    broadcast_if_small,
    summary_file_count,
    is_broadcastable,
    collect_most_frequent,
    row_key,
    stage_summary,
)
from kitchenwatch.llm.shingles import (
    differing_bits,
    min_required_overlap,
    intersection_sizes,
    build_shingle_sets,
    build_sketches,
)
from kitchenwatch.llm.sieves import split_by_bloom_filter
from kitchenwatch.llm.terms import count_terms
from kitchenwatch.llm.udfs import text_udf
from kitchenwatch.operators.skew import (
    find_hot_keys,
    sample_for_hot_keys,
    lookup_join,
    salted_join,
)
from kitchenwatch.runtime import releases_stages, stage

THRESHOLD = 0.75
SHINGLE_WORDS = 5
# Fraction of documents sampled to find recurring shingles, which are kept out of prefixes where
# possible. Any shingle order gives the same matches; this one stops shared passages inflating tiles.
SAMPLED_SHARE = 0.03
FREQUENT_SHINGLE_BYTES = 32 * 2**20
QUOTA_GROWTH = 32


@releases_stages
def similar_groups(
    docs: DataFrame,
    identity: str = "doc_id",
    text: str = "text",
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Assign each row of ``docs`` to its connected component of near-duplicates.

    Returns ``identity``, ``n_shingles``, ``component_id`` (the group's smallest id),
    ``group_size``, ``kept`` (true on one row with that id) and the ``row_key``.

    Sets that are already connected are not compared, which avoids quadratic cost on large groups of
    near-duplicates. Each set is first compared with the set that shares most of its prefix. The
    tiles are then searched for edges between groups, with a growing limit on candidates per entry,
    until no candidates remain unchecked.
    """
    join = _SimilarityJoin.of(docs, identity, text, threshold, shingle_words)
    components = connected_components(
        join.verify(join.anchor_pairs()).select("low", "high")
    )
    tiled_entries = tiles.assign_tiles(join.entries, join.threshold)
    max_candidates = 1
    while True:
        candidates = join.propose(
            _with_groups(tiled_entries, components), max_candidates
        )
        edges = join.verify(candidates).select("low", "high")
        if edges.count():
            components = connected_components(components.union(edges))
        pending_tiles = candidates.select(col("unfinished_tile").alias("tile")).dropna()
        if not pending_tiles.count():
            return _label_members(_with_groups(join.members, components), identity)
        tiled_entries = stage(
            lookup_join(
                tiled_entries, stage_summary(pending_tiles.distinct()), "tile", "inner"
            )
        )
        max_candidates *= QUOTA_GROWTH


def find_similar_pairs(
    docs: DataFrame,
    identity: str = "doc_id",
    text: str = "text",
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    A pair has the set ids ``low`` and ``high``, their ``overlap`` and their ``jaccard`` similarity.
    The mapping has ``identity`` and ``set``. Set ids are only valid within a single result.
    """
    join = _SimilarityJoin.of(docs, identity, text, threshold, shingle_words)
    tiled_entries = tiles.assign_tiles(join.entries, join.threshold).withColumn(
        "group", col("set")
    )
    members = join.members.select(col("id").alias(identity), "set")
    return join.verify(join.propose(tiled_entries, None)), members


@releases_stages
def drop_near_copies(
    docs: DataFrame, identity: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row from each `similar_groups` group."""
    return filter_by_verdicts(
        docs, similar_groups(docs, identity, text, **options), identity, text
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """The intermediate tables of one similarity join.

    Attributes:
        texts: Each ``row_key`` and ``text``. Shingles take more space than their text, so they are
            recomputed for the pairs that need them.
        sketches: Each ``row`` number with its ``id``, ``row_key`` and `build_sketches` output.
        members: Each row with its ``set`` id, the number of the first row with that shingle set.
        entries: The output of `tiles.find_candidate_entries` for the sets.
    """

    texts: DataFrame
    sketches: DataFrame
    members: DataFrame
    entries: DataFrame
    threshold: Fraction
    width: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        identity: str,
        text: str,
        min_similarity: float,
        width: int,
    ) -> _SimilarityJoin:
        if not 0 < min_similarity <= 1 or width < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle have a word or more"
            )
        threshold = Fraction(min_similarity).limit_denominator(1_000_000)
        texts = docs.select(identity, row_key(identity, text), text).toDF(
            "id", "row_key", "text"
        )
        frequent_shingles = _find_frequent_shingles(
            docs.sample(SAMPLED_SHARE, 0), text, width
        )
        sketch_udf = text_udf(
            lambda chunk: build_sketches(
                build_shingle_sets(chunk, width), frequent_shingles, threshold
            ),
            shingles.SKETCH_TYPE,
        )
        sketches = stage(
            texts.withColumn("sketch", sketch_udf("text")).select(
                monotonically_increasing_id().alias("row"), "id", "row_key", "sketch.*"
            )
        )
        duplicate_sets = stage_summary(
            sketches.where(col("size") > 0)
            .groupBy("digest")
            .agg(F.min("row").alias("first"), count("*").alias("rows"))
            .where(col("rows") > 1)
        )
        member_cols = ("row", "id", "row_key", "size")
        with_first_row = lookup_join(
            sketches.select(*member_cols, "digest"), duplicate_sets, "digest"
        )
        members = stage(
            with_first_row.select(*member_cols, coalesce("first", "row").alias("set"))
        )
        duplicate_rows = broadcast_if_small(
            members.where(col("row") != col("set")).select("row")
        )
        prefixes = sketches.join(duplicate_rows, "row", "left_anti").withColumnRenamed(
            "row", "set"
        )
        entry_count = int(
            (members.agg(F.sum("size")).first()[0] or 0) * (1 - threshold)
        )
        entries = stage(tiles.find_candidate_entries(prefixes, entry_count, threshold))
        texts = _deduplicate_hot_keys(texts.drop("id"), sketches.select("row_key"))
        return cls(texts, sketches, members, entries, threshold, width)

    def anchor_pairs(self) -> DataFrame:
        """Pair each set with the most common lower-numbered anchor among its entries, if any."""
        return (
            self.entries.where(col("anchor") < col("set"))
            .groupBy(col("set").alias("high"), "anchor")
            .count()
            .groupBy("high")
            .agg(max_by("anchor", struct("count", -col("anchor"))).alias("low"))
        )

    def propose(
        self, tiled_entries: DataFrame, max_candidates: int | None
    ) -> DataFrame:
        signatures = self.sketches.select(col("row").alias("set"), "signature")
        return tiles.propose_pairs(
            tiled_entries, signatures, self.threshold, max_candidates
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Stage the (``low``, ``high``) pairs that meet the threshold, with overlap and similarity.

        All sets in a large group are paired with the same anchor, so the joins that fetch bitmaps
        and texts are salted to handle the skew.
        """
        threshold = self.threshold
        width = self.width
        num_files = summary_file_count(pairs.sparkSession)
        enriched_pairs = candidates = stage_summary(
            pairs.select("low", "high").distinct()
        )
        for side in ("low", "high"):
            summary = struct("row_key", "size", "bitmap").alias(f"{side}_set")
            summaries = self.sketches.select(col("row").alias(side), summary)
            enriched_pairs = salted_join(
                enriched_pairs, summaries, side, fact_keys=candidates
            )
        bitmap_filter_udf = text_udf(
            lambda *columns: _passes_bitmap_filter(*columns, threshold), "boolean"
        )
        passes_filter = bitmap_filter_udf(
            "low_set.bitmap", "high_set.bitmap", "low_set.size", "high_set.size"
        )
        keys = explode(array("low_set.row_key", "high_set.row_key")).alias("row_key")
        pair_keys = stage(
            enriched_pairs.where(passes_filter)
            .select("low", "high", keys)
            .repartition(num_files)
        )
        if is_broadcastable(pair_keys):
            pair_texts = self.texts.join(broadcast(pair_keys), "row_key")
        else:
            pair_texts = salted_join(
                pair_keys,
                split_by_bloom_filter(self.texts, pair_keys, "row_key").suspects,
                "row_key",
            )

        overlap_udf = text_udf(
            lambda first, second: _compute_overlap_and_union(first, second, width),
            "struct<overlap bigint, union bigint>",
        )
        overlap = col("measured.overlap")
        union = col("measured.union")
        return stage(
            pair_texts.groupBy("low", "high")
            .agg(F.min("text").alias("first"), F.max("text").alias("second"))
            .select("low", "high", overlap_udf("first", "second").alias("measured"))
            .where(overlap * threshold.denominator >= union * threshold.numerator)
            .select("low", "high", overlap, (overlap / union).alias("jaccard"))
            .repartition(num_files)
        )


def _find_frequent_shingles(sample: DataFrame, text: str, width: int) -> pd.Index:
    """Return shingles that occur in more than one text of ``sample``, by ascending frequency."""
    counts = count_terms(
        sample,
        text,
        lit(False),
        lambda texts: build_shingle_sets(texts, width).to_arrow(),
    )
    recurring = stage_summary(
        counts.where(col("frequency") > 1).select("term", "frequency")
    )
    frequent = collect_most_frequent(recurring, "frequency", FREQUENT_SHINGLE_BYTES)
    ordered = frequent.sort_by([("frequency", "ascending"), ("term", "ascending")])
    return pd.Index(ordered["term"].to_numpy())


def _deduplicate_hot_keys(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate hot-key rows in ``texts``, since each duplicate would join to all its pairs."""
    hot_keys = find_hot_keys(sample_for_hot_keys(keys), ["row_key"])
    if hot_keys is None:
        return texts
    return texts.where(~hot_keys.is_hot).union(
        stage(texts.where(hot_keys.is_hot).distinct())
    )


def _passes_bitmap_filter(
    bitmaps: pa.Array,
    other_bitmaps: pa.Array,
    sizes: pa.Array,
    other_sizes: pa.Array,
    threshold: Fraction,
) -> pa.Array:
    hamming_distance = np.fromiter(
        map(differing_bits, bitmaps.to_pylist(), other_bitmaps.to_pylist()), np.int64
    )
    size = sizes.to_numpy()
    other_size = other_sizes.to_numpy()
    max_overlap = np.minimum(
        (size + other_size - hamming_distance) // 2, np.minimum(size, other_size)
    )
    return pa.array(max_overlap >= min_required_overlap(size, other_size, threshold))


def _compute_overlap_and_union(
    texts: pa.Array, other_texts: pa.Array, width: int
) -> pa.Array:
    sets = build_shingle_sets(texts, width)
    other_sets = build_shingle_sets(other_texts, width)
    overlap = intersection_sizes(sets, other_sets)
    return pa.StructArray.from_arrays(
        [overlap, sets.lengths + other_sets.lengths - overlap], ["overlap", "union"]
    )


def _with_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup_join(df, components.toDF("set", "group"), "set")
    return labelled.withColumn("group", coalesce("group", "set"))


def _label_members(members: DataFrame, identity: str) -> DataFrame:
    sort_key = struct(col("id").isNull().alias("lacks_id"), "id", "row_key", "row")
    groups = stage_summary(
        members.groupBy("group")
        .agg(F.min(sort_key).alias("first"), count("*").alias("rows"))
        .where(col("rows") > 1)
        .select("group", "first.id", "first.row", "rows")
        .toDF("group", "first_id", "first_row", "rows")
    )
    return lookup_join(members, groups, "group").select(
        col("id").alias(identity),
        col("size").alias("n_shingles"),
        coalesce("first_id", "id").alias("component_id"),
        coalesce("rows", lit(1)).alias("group_size"),
        (coalesce("first_row", "row") == col("row")).alias("kept"),
        "row_key",
    )
