"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give each distinct block an integer id
(its "name"). Adjacent ids are then paired and the pairs assigned ids in the same way, until each
text has a single content id. Ids come from comparing actual values, so two texts share one only if
they are equal: hashes are used for partitioning, never for equality. Row size is bounded by the
block size, regardless of text length.
"""

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from kitchenwatch.llm.arrays import RaggedArray, concat_ranges
from kitchenwatch.llm.rows import filter_by_verdicts, row_key
from kitchenwatch.llm.texts import as_binary, to_lowercase_bytes, to_utf8_bytes
from kitchenwatch.llm.udfs import text_udf
from kitchenwatch.operators.skew import lookup_join, slice_count
from kitchenwatch.runtime import releases_stages, create_small_df, stage

BLOCK_BYTES = 2_048
# Number of independently sorted buckets. A value id encodes a bucket and a rank within it.
BUCKETS = 2**20
# Fraction of rows sampled to detect hot values. Affects partitioning only.
SAMPLED_SHARE = 0.02
# Upper bound on pairing rounds, since no text reaches 2**32 blocks.
MAX_ROUNDS = 32


@releases_stages
def find_copies(
    docs: DataFrame,
    identity: str = "doc_id",
    text: str = "text",
    ignore_case: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find exact duplicates and return a keep or drop decision for each row of ``docs``.

    Returns ``identity``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text as
    compared), ``text_name`` (its content id) and ``row_key``. ``ignore_case`` applies to A-Z only,
    and null text is treated as empty. The row with the largest id is kept, with null ids sorting
    lowest. If that row is repeated, exactly one copy is kept. Other columns are ignored.
    """
    texts = _assign_content_ids(docs, identity, text, ignore_case, block_bytes)
    duplicate_groups = stage(
        texts.groupBy("name")
        .agg(
            F.max(struct("id", "row_key")).alias("last"), F.sum("repeats").alias("size")
        )
        .where(col("size") > 1)
        .select("name", "last.*", "size")
        .toDF("name", "keep_id", "keeper", "size")
    )
    is_unique = col("size").isNull()
    is_canonical = (col("keeper") == col("row_key")) & (col("repeat") == 1)
    return (
        lookup_join(texts, duplicate_groups, "name")
        .withColumn("repeat", explode(sequence(lit(1), "repeats")))
        .select(
            col("id").alias(identity),
            coalesce("keep_id", "id").alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (is_unique | is_canonical).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            col("name").alias("text_name"),
            "row_key",
        )
    )


@releases_stages
def drop_copies(
    docs: DataFrame, identity: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows kept by `find_copies` unchanged."""
    return filter_by_verdicts(
        docs, find_copies(docs, identity, text, **options), identity, text
    )


def _assign_content_ids(
    docs: DataFrame, identity: str, text: str, ignore_case: bool, block_bytes: int
) -> DataFrame:
    """Return each distinct row's ``row_key``, ``id``, ``digest``, ``repeats`` and final ``name``."""
    split_udf = text_udf(
        lambda texts: _split_into_blocks(
            to_lowercase_bytes(texts) if ignore_case else to_utf8_bytes(texts),
            block_bytes,
        ),
        "struct<digest binary, blocks array<binary>>",
    )

    def explode_blocks(df: DataFrame) -> DataFrame:
        is_first = col("place") == 0
        return (
            df.select(row_key(identity, text), identity, split_udf(text))
            .toDF("row_key", "id", "cut")
            .select(
                "row_key",
                "id",
                "cut.digest",
                size("cut.blocks"),
                posexplode("cut.blocks"),
            )
            .toDF("row_key", "id", "digest", "pieces", "place", "value")
            .withColumn("digest", when(is_first, col("digest")))
            .withColumn("repeats", is_first.cast("bigint"))
        )

    rounds = [
        _assign_value_ids(
            explode_blocks(docs), explode_blocks(docs.sample(SAMPLED_SHARE, 0))
        )
    ]
    max_blocks = rounds[0].agg(F.max("pieces")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        pairs = _pair_adjacent_blocks(rounds[-1].where(col("pieces") > 1))
        rounds.append(_assign_value_ids(pairs, pairs.sample(SAMPLED_SHARE, 0)))
    completed = (
        blocks.where(col("pieces") == 1).withColumn(
            "name", col("name") * MAX_ROUNDS + round_idx
        )
        for round_idx, blocks in enumerate(rounds)
    )
    grouped = reduce(DataFrame.unionByName, completed).groupBy(
        "row_key", "id", "digest", "name"
    )
    return stage(grouped.agg(F.sum("repeats").alias("repeats")))


def _pair_adjacent_blocks(blocks: DataFrame) -> DataFrame:
    """Pair adjacent block ids into a new ``value``. An unpaired last id is padded with null."""
    is_even = col("place") % 2 == 0
    pair_ids = (F.max(when(side, col("name"))) for side in (is_even, ~is_even))
    position = shiftright("place", 1)
    num_pairs = shiftright(col("pieces") + 1, 1)
    return stage(
        blocks.groupBy(
            "row_key", "id", position.alias("place"), num_pairs.alias("pieces")
        ).agg(
            F.max("digest").alias("digest"),
            F.sum("repeats").alias("repeats"),
            array(*pair_ids).alias("value"),
        )
    )


def _assign_value_ids(blocks: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace each ``value`` with an integer id (``name``) shared only by equal values.

    The most frequent values in ``sample``, up to ``slice_count`` of them, would skew their
    buckets. They are preassigned negative ids and their rows are distributed evenly.
    """
    spark = blocks.sparkSession
    value_type = dict(blocks.dtypes)["value"]
    repeated = sample.groupBy("value").count().where(col("count") > 2)
    hot_values = (
        repeated.orderBy(desc("count"), "value").limit(slice_count(spark)).collect()
    )
    hot_ids = [(row.value, -rank) for rank, row in enumerate(hot_values, start=1)]
    hot_lookup = create_small_df(spark, hot_ids, f"value {value_type}, name bigint")
    is_rare = col("name").isNull()
    bucket_hash = when(is_rare, xxhash64("value")).otherwise(
        xxhash64("row_key", "place")
    )
    rank = (
        dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("bigint")
    )
    return stage(
        blocks.join(broadcast(hot_lookup), "value", "left")
        .withColumn("bucket", pmod(bucket_hash, lit(BUCKETS)))
        .withColumn("value", when(is_rare, col("value")))
        .withColumn("name", coalesce("name", rank * BUCKETS + col("bucket")))
        .drop("bucket", "value")
    )


def _split_into_blocks(data: RaggedArray, block_bytes: int) -> pa.Array:
    """Return each text's SHA-256 digest and blocks. An empty text has one empty block."""
    block_counts = np.maximum(-(-data.lengths // block_bytes), 1)
    starts = (
        np.repeat(data.starts, block_counts)
        + concat_ranges(0, block_counts) * block_bytes
    )
    blocks = as_binary(RaggedArray(data.values, np.append(starts, len(data.values))))
    fields = [
        pa.array([hashlib.sha256(row).digest() for row in data], pa.binary()),
        pa.ListArray.from_arrays(np.append(0, np.cumsum(block_counts)), blocks),
    ]
    return pa.StructArray.from_arrays(fields, ["digest", "blocks"])
