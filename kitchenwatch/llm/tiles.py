"""Candidate generation for the Jaccard join, using size-banded tiles and bitmap signature pruning.

An entry is one shingle in the prefix of one set. A tile holds the entries for one shingle whose
sets fall in one size band, plus replicated entries of larger sets that could still match them.
Every similar pair shares at least one tile. Partitioning by size band alone would put a fixed
fraction of the corpus in each tile; adding the shingle keeps tiles small at any corpus size.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from kitchenwatch.llm.arrays import (
    RaggedArray,
    split_by_budget,
    concat_ranges,
    find_runs,
)
from kitchenwatch.llm.rows import summary_file_count, stage_summary
from kitchenwatch.llm.shingles import SIGNATURE_WORDS, min_required_overlap
from kitchenwatch.llm.texts import to_utf8_bytes
from kitchenwatch.operators.skew import lookup_join, slice_count
from kitchenwatch.runtime import releases_stages, stage, task_count

ENTRIES_PER_BUCKET = 250_000
# A tile with more entries is hot, and signatures are joined to its entries. For a smaller tile it
# is cheaper to join the few pairs to their bitmaps, since most pairs occur in many tiles.
HOT_SHINGLE_ENTRIES = 8
# A hot tile is split into blocks of about this size, and a task compares two blocks at a time.
BLOCK_ENTRIES = 512
PAIR_BATCH_SIZE = 2**15

# ``rest`` counts a set's shingles from this one onward. ``anchor`` is a set with the same shingle.
_ENTRY_FIELDS = {
    "shingle": "long",
    "set": "long",
    "size": "int",
    "rest": "int",
    "anchor": "long",
}
_NO_ANCHOR = np.iinfo(np.int64).max


def find_candidate_entries(
    prefixes: DataFrame, num_entries: int, threshold: Fraction
) -> DataFrame:
    """Return the entries that may share their shingle with a set of compatible size.

    ``prefixes`` has ``set``, ``size`` and ``prefix`` columns, and about ``num_entries`` entries.
    Most shingles occur in only one set, so entries are packed into arrays for the shuffle. Within
    a batch, only the first entry for a shingle goes to that shingle's bucket. The rest are already
    known to be shared and are spread across buckets, so frequent shingles cause no skew. Every
    task gets the same number of buckets.
    """
    spark = prefixes.sparkSession
    buckets = max(slice_count(spark), num_entries // ENTRIES_PER_BUCKET)
    packed_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _ENTRY_FIELDS.items()
    )
    entry_schema = ", ".join(f"{name} {dtype}" for name, dtype in _ENTRY_FIELDS.items())
    return (
        prefixes.select("set", "size", "prefix")
        .mapInArrow(
            partial(map, partial(_pack_buckets, buckets=buckets)),
            f"bucket int, {packed_schema}",
        )
        .repartitionById(task_count(spark), "bucket")
        .groupBy("bucket")
        .applyInArrow(lambda bucket: _unpack_shared(bucket, threshold), entry_schema)
    )


def _pack_buckets(batch: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    prefixes = RaggedArray.from_arrow(batch["prefix"])
    set_ids, sizes = (
        np.repeat(batch[name].to_numpy(), prefixes.lengths) for name in ("set", "size")
    )
    entries = {
        "shingle": prefixes.values,
        "set": set_ids,
        "size": sizes.astype(np.int32),
        "rest": (sizes - concat_ranges(0, prefixes.lengths)).astype(np.int32),
        "anchor": _find_anchors(prefixes.values, set_ids),
    }
    bucket_ids = (
        np.where(entries["anchor"] < set_ids, set_ids, prefixes.values) % buckets
    )
    bucket_ids = bucket_ids.astype(np.int32)
    order = np.argsort(bucket_ids, kind="stable")
    starts, lengths = find_runs(bucket_ids[order])
    packed = [
        RaggedArray.of_lengths(field[order], lengths).to_arrow()
        for field in entries.values()
    ]
    return pa.record_batch(
        [bucket_ids[order[starts]], *packed], names=["bucket", *entries]
    )


def _unpack_shared(bucket: pa.Table, threshold: Fraction) -> pa.Table:
    entries = {
        name: RaggedArray.from_arrow(bucket[name]).values for name in _ENTRY_FIELDS
    }
    is_shared_in_batch = entries["anchor"] != _NO_ANCHOR
    entries["anchor"] = np.minimum(
        entries["anchor"], _find_anchors(entries["shingle"], entries["set"])
    )
    shared = np.flatnonzero(entries["anchor"] != _NO_ANCHOR)
    shared = shared[np.lexsort([entries["size"][shared], entries["shingle"][shared]])]
    shingles = entries["shingle"][shared]
    sizes = entries["size"][shared].astype(np.int64)
    can_match_next = (
        sizes[:-1] * threshold.denominator >= sizes[1:] * threshold.numerator
    )
    can_match_next &= shingles[:-1] == shingles[1:]
    is_candidate = np.isin(shingles, entries["shingle"][is_shared_in_batch])
    is_candidate[:-1] |= can_match_next
    is_candidate[1:] |= can_match_next
    return pa.table(entries).take(shared[is_candidate])


def _find_anchors(shingles: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
    """Return the minimum set ID for each entry's shingle, or ``_NO_ANCHOR`` if it occurs once."""
    order = np.argsort(shingles)
    starts, lengths = find_runs(shingles[order])
    min_set_ids = np.where(
        lengths > 1, np.minimum.reduceat(set_ids[order], starts), _NO_ANCHOR
    )
    anchors = np.empty_like(set_ids)
    anchors[order] = np.repeat(min_set_ids, lengths)
    return anchors


def assign_tiles(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each entry to the ``tile`` of its own band and those of smaller sets it could match.

    Size bands are bounded by powers of two. ``is_host`` marks entries that can be the smaller side
    of a pair in their tile, which requires enough remaining shingles to match a set of equal size.
    """

    def get_size_band(size: Column) -> Column:
        return length(F.bin(size))

    size = col("size").cast("bigint")
    remaining = col("rest").cast("bigint")
    numerator, denominator = threshold.as_integer_ratio()
    bands = explode(
        sequence(
            get_size_band(floor(size * numerator / denominator)), get_size_band(size)
        )
    )
    can_match_same_size = remaining * (numerator + denominator) >= 2 * size * numerator
    return entries.withColumn("band", bands).select(
        xxhash64("shingle", "band").alias("tile"),
        "set",
        "size",
        "rest",
        ((col("band") == get_size_band(size)) & can_match_same_size).alias("is_host"),
    )


@releases_stages
def propose_pairs(
    placed: DataFrame, signatures: DataFrame, threshold: Fraction, quota: int | None
) -> DataFrame:
    """Return materialized candidate pairs of sets, ``low`` and ``high``, that share a tile.

    ``placed`` holds entries assigned to tiles, each with the ``group`` of sets it is known to be
    connected to. Sets in the same group are not paired. The largest group in a hot tile gets its
    own blocks, which are never compared with each other, so the work on connected sets is linear.

    With a ``quota``, an entry in a hot tile emits only its closest candidates in each block. If any
    were dropped, its pairs record the ``unfinished_tile``, which must be searched again.
    """
    tile_stats = stage(
        placed.groupBy("tile", "group")
        .agg(count("*").alias("members"), bool_or("is_host").alias("has_host"))
        .groupBy("tile")
        .agg(
            F.sum("members").alias("entries"),
            F.max("members").alias("insiders"),
            max_by("group", "members").alias("largest_group"),
            bool_or("has_host").alias("has_host"),
        )
        .where(col("has_host") & (col("entries") > col("insiders")))
        .drop("has_host")
        .repartition(summary_file_count(placed.sparkSession))
    )
    active_entries = stage(lookup_join(placed, tile_stats, "tile", "inner"))
    is_hot = col("entries") > HOT_SHINGLE_ENTRIES
    in_largest_group = col("group") == col("largest_group")
    other_blocks = ceil((col("entries") - col("insiders")) / BLOCK_ENTRIES)
    group_blocks = ceil(col("insiders") / BLOCK_ENTRIES)
    salt = xxhash64("set")
    block = when(in_largest_group, other_blocks + pmod(salt, group_blocks)).otherwise(
        pmod(salt, other_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(in_largest_group, other_blocks).otherwise(other_blocks + group_blocks) - 1,
    )
    hot_entries = (
        active_entries.where(is_hot)
        .join(signatures, "set")
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
    )
    cold_entries = active_entries.where(~is_hot).withColumns(
        {"block": lit(0), "partner": lit(0)}
    )
    cells = (
        hot_entries.unionByName(cold_entries, allowMissingColumns=True)
        .groupBy("tile", least("block", "partner"), greatest("block", "partner"))
        .agg(collect_list(struct(*_CellEntries._fields)))
        .toDF("tile", "first", "second", "members")
    )

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_candidate_pairs(batch, threshold, quota)

    pairs = cells.mapInArrow(
        generate_pairs, "low long, high long, unfinished_tile long"
    )
    return stage_summary(pairs.distinct())


class _CellEntries(NamedTuple):
    """The entries in a batch of cells. A cell is a single block or a pair of blocks in a tile."""

    block: np.ndarray
    set: np.ndarray
    group: np.ndarray
    size: np.ndarray
    rest: np.ndarray
    is_host: np.ndarray
    signature: np.ndarray


def _generate_candidate_pairs(
    cells: pa.RecordBatch, threshold: Fraction, quota: int | None
) -> Iterator[pa.RecordBatch]:
    """Compare each entry with earlier ones in a single-block cell, or with the other block."""
    cell_ids, rows = (
        cells["members"].value_parent_indices().to_numpy(),
        cells["members"].flatten(),
    )
    rows = rows.take(
        np.lexsort([rows.field("set"), -rows.field("block").to_numpy(), cell_ids])
    )
    has_signature = rows.field("signature").is_valid().to_numpy(False)
    signatures = np.zeros((len(rows), SIGNATURE_WORDS), np.uint64)
    signature_words = to_utf8_bytes(rows.field("signature")).values.view(np.uint64)
    signatures[has_signature] = signature_words.reshape(-1, SIGNATURE_WORDS)
    int_fields = (
        rows.field(name).cast(pa.int64()).to_numpy()
        for name in _CellEntries._fields[:-1]
    )
    entries = _CellEntries(*int_fields, signatures)

    cell_start = np.repeat(*find_runs(cell_ids))
    block_start = np.repeat(*find_runs(cell_ids, entries.block))
    is_single_block = (cells["first"].to_numpy() == cells["second"].to_numpy())[
        cell_ids
    ]
    pair_counts = (
        np.where(is_single_block, np.arange(len(rows)), block_start) - cell_start
    )
    tiles = cells["tile"].to_numpy()[cell_ids]
    limits = np.where(has_signature, quota or np.inf, np.inf)
    for chunk in split_by_budget(pair_counts, PAIR_BATCH_SIZE):
        left = np.repeat(np.arange(chunk.start, chunk.stop), pair_counts[chunk])
        right = concat_ranges(cell_start[chunk], pair_counts[chunk])
        left, right = _prune_pairs(entries, left, right, threshold)
        _, candidate_counts = find_runs(left)
        within_quota = concat_ranges(0, candidate_counts) < limits[left]
        is_finished = np.repeat(candidate_counts, candidate_counts) <= limits[left]
        pairs = {
            "low": np.minimum(entries.set[left], entries.set[right]),
            "high": np.maximum(entries.set[left], entries.set[right]),
            "unfinished_tile": pa.array(tiles[left], mask=is_finished),
        }
        candidates = pa.table(pairs).filter(within_quota)
        yield from candidates.group_by(list(pairs), use_threads=False).aggregate(
            []
        ).to_batches()


def _prune_pairs(
    entries: _CellEntries, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that pass every filter, with the closest candidates for each ``left`` first.

    A pair only needs to be found at its first shared shingle, where the overlap cannot exceed
    either entry's ``rest`` (positional filtering).
    """
    min_overlap = min_required_overlap(
        entries.size[left], entries.size[right], threshold
    )
    is_candidate = (
        (entries.group[left] != entries.group[right])
        & (entries.is_host[left] | entries.is_host[right] > 0)
        & (np.minimum(entries.rest[left], entries.rest[right]) >= min_overlap)
    )
    left = left[is_candidate]
    right = right[is_candidate]
    min_overlap = min_overlap[is_candidate]
    differing_bits = np.bitwise_count(
        entries.signature[left] ^ entries.signature[right]
    )
    max_overlap = (
        entries.size[left]
        + entries.size[right]
        - differing_bits.sum(axis=1, dtype=np.int64)
    ) // 2
    closest_first = np.lexsort([min_overlap - max_overlap, left])
    closest_first = closest_first[(max_overlap >= min_overlap)[closest_first]]
    return left[closest_first], right[closest_first]
