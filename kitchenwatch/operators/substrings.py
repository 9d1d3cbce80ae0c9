"""Substring matching with equi-joins, avoiding a cross join of terms and texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    left,
    length,
    lit,
    sequence,
    substring,
)

from kitchenwatch.operators.skew import lookup_join
from kitchenwatch.runtime import stage, task_count


def count_substring_matches(terms_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Add each term's count of matching texts (``matches``) and their lowest ID (``first_match``).

    ``terms_df`` must have a ``term`` column of distinct, non-empty strings. ``texts_df`` must have
    ``text`` and a unique ``text_id``.

    Terms are indexed by their longest prefix with a power-of-two length. Wherever a prefix occurs
    in a text, a candidate substring is extracted for each term length under that prefix. Candidates
    are then counted and joined to the full terms. The cost per text depends only on its length, not
    on the number of terms or their similarity.
    """
    term_length = length("term")
    prefix_length = F.pow(2, length(F.bin(term_length)) - 1).cast("int")
    prefixes_df = stage(
        terms_df.groupBy(left("term", prefix_length).alias("head")).agg(
            collect_set(term_length).alias("lengths")
        )
    )
    prefix_lengths = prefixes_df.agg(collect_set(length("head"))).scalar()

    last_start = length("text") - col("width") + 1
    ngrams_df = (
        texts_df.repartition(task_count(texts_df.sparkSession), "text_id")
        .withColumn("widths", prefix_lengths)
        .select("text_id", "text", explode("widths").alias("width"))
        .where(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select(
            "text_id",
            "text",
            "start",
            substring("text", "start", "width").alias("head"),
        )
    )
    candidate_counts_df = (
        lookup_join(ngrams_df, prefixes_df, "head", "inner")
        .withColumn("length", explode("lengths"))
        .select("text_id", substring("text", "start", "length").alias("term"))
        .distinct()
        .groupBy("term")
        .agg(count("*").alias("matches"), F.min("text_id").alias("first_match"))
    )
    return terms_df.join(candidate_counts_df, "term", "left").fillna(
        0, subset=["matches"]
    )
