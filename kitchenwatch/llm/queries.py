"""Queries that run the operators with production settings on the tables in a data directory.

Each query takes a SparkSession and the directory. Queries that train a model hold out one fold of
the documents, assigned by the CRC-32 of their ids, so they can be evaluated on unseen data.
"""

import math
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, crc32, lit

from kitchenwatch.llm import block_naming, context_trees, decontamination, jaccard, urls
from kitchenwatch.llm.language import fit_languages
from kitchenwatch.llm.mixing import SourcePool
from kitchenwatch.llm.quality import QualityModel, fit_quality
from kitchenwatch.llm.quotas import Source, allocate_budget
from kitchenwatch.llm.terms import sum_terms
from kitchenwatch.llm.toxicity import fit_toxicity
from kitchenwatch.llm.udfs import word_count
from kitchenwatch.llm.unigrams import word_probabilities
from kitchenwatch.runtime import releases_stages, create_small_df, stage
from kitchenwatch.sources.tables import table_path

URL_RULES = (
    urls.Rule(urls.ALLOW, "com"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
# Weights are assigned to sources round-robin. The word budget is MIX_SCALE times the corpus size.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule, if any."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = urls.filter_urls(pages, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return _classify_held_out(docs, held_out, model.score("text"), TOXICITY_THRESHOLD)


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate passages in the documents that match benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).drop("row_key")


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = stage(docs.select("doc_id", "source", word_count("text").alias("size")))
    pool = SourcePool.of(doc_sizes, array("source"), col("size"), ["doc_id", "size"])
    sizes = pool.source_sizes
    targets = compute_source_targets(pool)
    source_rows = [
        (source, sizes[source], target) for source, target in targets.items()
    ]
    source_stats = create_small_df(
        spark, source_rows, "name string, source_size bigint, target double"
    )
    return (
        pool.mix(targets, MAX_EPOCHS)
        .join(broadcast(source_stats), col("source").eqNullSafe(col("name")))
        .withColumns({"taken": F.size("uses") * col("size"), "copies": F.size("uses")})
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )


@releases_stages
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context-tree weighting and word unigrams."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(5, 1)
    )
    word_probs, training_tokens = word_probabilities(docs, ~col("held_out"))
    code_lengths = context_trees.compute_code_lengths(docs, ~col("held_out"))
    return sum_terms(
        docs, "text", ["doc_id", "held_out"], [word_probs, code_lengths]
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(training_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        (-math.log10(2) * col("code_bits")).alias("score"),
        (col("code_bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    duplicates = block_naming.find_copies(read_table(spark, data_dir, "documents"))
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    labels = read_table(spark, data_dir, "labels")
    model = train_quality_model(docs.where(~held_out), labels.where(~held_out))
    return _classify_held_out(docs, held_out, model.score("text"), QUALITY_THRESHOLD)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of near-duplicates."""
    groups = jaccard.similar_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    prediction = fit_languages(docs.where(~held_out)).predict("text").alias("guess")
    return docs.select("doc_id", held_out.alias("held_out"), prediction).select(
        "doc_id", "held_out", col("guess.language").alias("lang_pred"), "guess.score"
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier with documents labelled good as positives. Negative labels are ignored."""
    return fit_quality(docs, labels.where(col("quality") == 1))


def compute_source_targets(pool: SourcePool) -> dict[Source, float]:
    """Compute the target word count for each source in the mix."""
    sizes = pool.source_sizes
    return allocate_budget(
        MIX_SCALE * sum(pool.pattern_sizes.values()),
        dict(zip(sizes, cycle(SOURCE_WEIGHTS))),
        {source: MAX_EPOCHS * size for source, size in sizes.items()},
    )


def _classify_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
