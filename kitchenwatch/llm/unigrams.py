"""A word unigram model, used as the baseline for evaluating stronger language models."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from kitchenwatch.llm.terms import TermTable, count_terms
from kitchenwatch.llm.texts import BOUNDARY, SPACE, Words, to_lowercase_bytes
from kitchenwatch.runtime import stage

PSEUDO_COUNT = 0.5


def word_probabilities(
    docs: DataFrame, is_train: Column, text: str = "text"
) -> tuple[TermTable, int]:
    """Return a table of all tokens in ``docs``, and the token count where ``is_train`` is true.

    A text's tokens are its ASCII-lowercased words plus an end-of-text marker. Summing the table
    over them gives ``n_tokens``, ``n_known`` (seen in training) and ``base_score``, the log10
    probability. All unseen tokens use the smoothed probability of a single out-of-vocabulary word.
    """
    counts = stage(count_terms(docs, text, is_train, _tokenize, "binary"))
    train_count = col("marked")
    total, vocab_size = counts.agg(
        coalesce(F.sum(train_count), lit(0)), count_if(train_count > 0)
    ).first()
    value_cols = {
        "n_tokens": lit(1).cast("bigint"),
        "n_known": (train_count > 0).cast("bigint"),
        "base_score": log10(
            (train_count + PSEUDO_COUNT) / (total + PSEUDO_COUNT * (vocab_size + 1))
        ),
    }
    return (
        TermTable(counts.withColumns(value_cols), tuple(value_cols), _tokenize),
        total,
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    return Words(
        to_lowercase_bytes(texts).padded(0, 1, SPACE).padded(0, 1, BOUNDARY)
    ).to_arrow()
