"""Benchmark decontamination by approximate passage matching, which tolerates small edits.

Documents are searched map-side and never shuffled. The benchmark is indexed in blocks of bounded
size and sent to the executors. The search itself is implemented in `qgrams`.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from kitchenwatch.llm.qgrams import BenchmarkIndex, MatchConfig
from kitchenwatch.llm.rows import filter_by_verdicts, row_key
from kitchenwatch.llm.udfs import text_udf
from kitchenwatch.runtime import releases_stages, stage

BLOCK_BYTES = 2**20
# Large chunks amortize the fixed cost of an alignment over many candidates.
SEARCH_CHUNK_BYTES = 2**19

_SPAN_FIELDS = ("start", "end", "edits")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    identity: str = "doc_id",
    text: str = "text",
    item_identity: str = "item_id",
    item_text: str = "text",
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per benchmark passage found anywhere in a text. Clean documents yield none.

    The columns are ``identity``, ``item_id``, ``start`` and ``end`` (zero-based code point offsets),
    the ``edits`` in the passage's best window, and the document's ``row_key``. Case, punctuation
    and whitespace are ignored; see `MatchConfig` for the other matching rules. The corpus is
    scanned once per ``block_bytes`` of benchmark text.

    Null and empty texts never match, on either side, and null ids are passed through. Duplicate
    documents are each reported, while duplicate items are reported once. Other columns are ignored.
    """
    items = benchmark.select(
        col(item_identity).alias("id"), col(item_text).alias("text")
    )
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    id_type = dict(items.dtypes)["id"]
    item_block = pmod(xxhash64("id", "text"), lit(num_blocks))

    def search_block(block_id: int) -> DataFrame:
        block_items = items.where(
            (item_block == block_id) & (length("text") >= matching.min_chars)
        )
        ids, texts = (
            column.combine_chunks()
            for column in block_items.distinct().toArrow().columns
        )
        index = BenchmarkIndex(texts, matching)
        passages_udf = text_udf(
            lambda chunk: _find_passage_lists(index, ids, chunk),
            f"array<struct<item_id {id_type}, start bigint, end bigint, edits bigint>>",
            SEARCH_CHUNK_BYTES,
        )
        with_passages = docs.select(
            col(identity).alias("id"),
            col(text).alias("text"),
            passages_udf(text).alias("passages"),
        )
        matches = with_passages.where(size("passages") > 0).withColumn(
            "row_key", row_key("id", "text")
        )
        return stage(
            matches.select(col("id").alias(identity), inline("passages"), "row_key")
        )

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


@releases_stages
def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    identity: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by `find_contamination`, leaving the rest unchanged."""
    matches = find_contamination(docs, benchmark, identity, text, **options)
    return filter_by_verdicts(
        docs, matches.withColumn("kept", lit(False)), identity, text
    )


def _find_passage_lists(
    index: BenchmarkIndex, item_ids: pa.Array, texts: pa.Array
) -> pa.Array:
    passages = np.array(sorted(index.passages(texts)), np.int64).reshape(
        -1, 2 + len(_SPAN_FIELDS)
    )
    row_indices, item_indices, *spans = np.ascontiguousarray(passages.T)
    structs = pa.StructArray.from_arrays(
        [item_ids.take(item_indices), *spans], ["item_id", *_SPAN_FIELDS]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)), structs
    )
