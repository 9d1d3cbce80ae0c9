"""Count term frequencies in a corpus and sum per-term values for each document."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from kitchenwatch.llm.arrays import RaggedArray
from kitchenwatch.llm.rows import collect_most_frequent
from kitchenwatch.llm.udfs import iter_chunks, limit_arrow_batches, text_udf
from kitchenwatch.runtime import stage

# Maps each text to its list of terms.
Tokenizer = Callable[[pa.Array], pa.ListArray]

# A task merges its buffered counts above this many rows, and flushes them if over half remain.
PENDING_COUNTS = 1_000_000
# Each chunk builds a hash table, so chunks must be large enough to amortize that cost.
TERM_CHUNK_BYTES = 2 * 2**20
COMMON_TERM_BYTES = 32 * 2**20


@dataclass(frozen=True)
class TermTable:
    """Materialized ``rows`` with a ``term``, its corpus ``frequency``, and numeric ``values``."""

    rows: DataFrame
    values: tuple[str, ...]
    tokenizer: Tokenizer


def count_terms(
    docs: DataFrame,
    text: str,
    marked: Column,
    tokenizer: Tokenizer,
    term_type: str = "bigint",
) -> DataFrame:
    """Return each ``term`` with its overall ``frequency`` and its count in ``marked`` documents.

    Counts are pre-aggregated map-side, so a common term is shuffled only a few times per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for batch in batches:
            for counts in _count_batch(batch, tokenizer):
                pending.append(counts)
                if sum(map(len, pending)) > PENDING_COUNTS:
                    pending = [_merge_counts(pending)]
                    if len(pending[0]) > PENDING_COUNTS // 2:
                        yield from pending.pop().to_batches()
        if pending:
            yield from _merge_counts(pending).to_batches()

    limit_arrow_batches(docs.sparkSession)
    return (
        docs.select(
            col(text).alias("text"), coalesce(marked, lit(False)).alias("marked")
        )
        .mapInArrow(
            count_partition, f"term {term_type}, frequency bigint, marked bigint"
        )
        .groupBy("term")
        .agg(F.sum("frequency").alias("frequency"), F.sum("marked").alias("marked"))
    )


def _count_batch(batch: pa.RecordBatch, tokenizer: Tokenizer) -> Iterator[pa.Table]:
    for is_marked in (False, True):
        texts = batch["text"].filter(pc.equal(batch["marked"], is_marked))
        for chunk in iter_chunks(texts, TERM_CHUNK_BYTES):
            terms, counts = pc.value_counts(tokenizer(texts[chunk]).flatten()).flatten()
            marked_counts = pc.multiply(counts, int(is_marked))
            yield pa.table(
                {"term": terms, "frequency": counts, "marked": marked_counts}
            )


def _merge_counts(counts: Sequence[pa.Table]) -> pa.Table:
    by_term = pa.concat_tables(counts).group_by("term", use_threads=False)
    sums = by_term.aggregate([("frequency", "sum"), ("marked", "sum")])
    return sums.rename_columns({"frequency_sum": "frequency", "marked_sum": "marked"})


def sum_terms(
    docs: DataFrame,
    text: str,
    keep_cols: Sequence[str],
    tables: Sequence[TermTable],
    max_lookup_bytes: int = COMMON_TERM_BYTES,
) -> DataFrame:
    """Return each row's ``keep_cols`` and the sum of every table's values over its terms.

    A table's most frequent terms, up to ``max_lookup_bytes``, are looked up map-side. Only the
    remaining terms are shuffled and joined, so the sums are exact for a table of any size and the
    join has no hot keys. Terms missing from a table contribute zero.
    """
    lookup_cols = [
        _build_common_term_lookup(table, max_lookup_bytes)(text) for table in tables
    ]
    partial_sums = stage(
        docs.select(
            monotonically_increasing_id().alias("row"),
            struct(*keep_cols).alias("kept"),
            *(
                column.alias(f"common_{index}")
                for index, column in enumerate(lookup_cols)
            ),
        )
    )
    joined, totals = partial_sums, {}
    for index, table in enumerate(tables):
        common_sums = col(f"common_{index}")
        rare_col = f"rare_{index}"
        rare_sums = (
            partial_sums.select("row", explode(common_sums["missed"]).alias("term"))
            .join(table.rows, "term")
            .groupBy("row")
            .agg(
                struct(*(F.sum(name).alias(name) for name in table.values)).alias(
                    rare_col
                )
            )
        )
        joined = joined.join(rare_sums, "row", "left")
        for name in table.values:
            totals[name] = common_sums[name] + coalesce(col(rare_col)[name], lit(0))
    passthrough = {name: col("kept")[name] for name in keep_cols}
    return joined.select(
        *(column.alias(name) for name, column in (passthrough | totals).items())
    )


def _build_common_term_lookup(
    table: TermTable, max_bytes: int
) -> Callable[[str], Column]:
    """Build a UDF that sums values over a text's common terms and lists the rest in ``missed``."""
    terms_df = table.rows.select("term", "frequency", *table.values)
    common = collect_most_frequent(terms_df, "frequency", max_bytes)
    tokenizer = table.tokenizer
    vocabulary = common["term"].combine_chunks()
    values = {name: np.append(common[name].to_numpy(), 0) for name in table.values}

    def sum_common_terms(texts: pa.Array) -> pa.Array:
        term_lists = tokenizer(texts)
        terms = term_lists.flatten()
        indices = pc.fill_null(
            pc.index_in(terms, vocabulary), len(vocabulary)
        ).to_numpy()
        by_text = RaggedArray.of_lengths(indices, term_lists.value_lengths().to_numpy())
        is_missed = indices == len(vocabulary)
        missed = pa.ListArray.from_arrays(
            by_text.where(is_missed).offsets, terms.filter(is_missed)
        )
        sums = [by_text.sums(column[indices]) for column in values.values()]
        return pa.StructArray.from_arrays([missed, *sums], ["missed", *values])

    types = dict(terms_df.dtypes)
    fields = [
        f"missed array<{types['term']}>",
        *(f"{name} {types[name]}" for name in values),
    ]
    return text_udf(sum_common_terms, f"struct<{', '.join(fields)}>", TERM_CHUNK_BYTES)
