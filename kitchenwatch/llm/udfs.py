"""Helpers for running vectorized UDFs on text columns with bounded memory."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from kitchenwatch.llm.arrays import split_by_budget
from kitchenwatch.llm.texts import Words, to_utf8_bytes

ARROW_BATCH_BYTES = 4 * 2**20
# Vectorized code uses a few dozen times the input size in memory, and is fastest if that fits in
# the CPU cache.
CHUNK_BYTES = 2**18
# Per-row overhead added to the text size, so that a chunk of empty texts is bounded too.
ROW_BYTES = 256

_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session sets its own limit.

    Spark's default of 10,000 rows per batch is far too large when rows are whole documents.
    """
    if spark.conf.get(_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_CONFIG_KEY, str(ARROW_BATCH_BYTES))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` each. An oversized text gets its own chunk."""
    return split_by_budget(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy() + ROW_BYTES, chunk_bytes
    )


def text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` in chunks, sized by the first column."""
    limit_arrow_batches(SparkSession.active())

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = list(iter_chunks(columns[0], chunk_bytes)) or [slice(0)]
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return text_udf(
        lambda texts: pa.array(Words(to_utf8_bytes(texts)).counts), "bigint"
    )(text)
