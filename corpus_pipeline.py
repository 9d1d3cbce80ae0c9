"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight.

Each stage consumes the previous stage's output. All but the last return a subset of their input
rows with all columns unchanged. No stage requires ids to be unique or non-null.

When run as a script, it checkpoints each stage to an output directory and resumes from there.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from kitchenwatch.llm import queries
from kitchenwatch.llm.block_naming import drop_copies
from kitchenwatch.llm.decontamination import drop_contaminated
from kitchenwatch.llm.jaccard import drop_near_copies
from kitchenwatch.llm.mixing import SourcePool
from kitchenwatch.llm.resuming import write_stages
from kitchenwatch.llm.udfs import word_count
from kitchenwatch.runtime import releases_stages, stage
from kitchenwatch.session import create_local_session, create_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    model = queries.train_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return docs.where(model.score("text") >= queries.QUALITY_THRESHOLD)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the largest id in each group."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row per sampled document and ``epoch``."""
    pool = SourcePool.of(docs, array("source"), word_count("text"), ["doc_id", "text"])
    mixed = pool.mix(
        queries.compute_source_targets(pool), queries.MAX_EPOCHS, output="epoch"
    )
    return mixed.withColumn("epoch", explode("epoch.epoch"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
]


@releases_stages
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's output and print a JSON line for it. The last output is the mix."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the stages' results")
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    args = parser.parse_args(argv)
    spark = create_local_session(args.cores) if args.cores else create_session()
    for result in write_stages(spark, STAGES, args.data_dir, args.output):
        print(json.dumps(result._asdict()), flush=True)


if __name__ == "__main__":
    main()
