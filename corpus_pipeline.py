"""Build shuffled training shards from raw documents.

The pipeline removes toxic documents, near duplicates and benchmark-contaminated documents, in that
order. The rest are mixed to the target source weights and shuffled into shards. Each stage takes the
session, the previous stage's output, and the directory containing the ``labels`` and ``benchmark`` tables.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER TARGET_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from churnlake.llm.decontamination import drop_contaminated
from churnlake.llm.jaccard import drop_near_duplicates
from churnlake.llm.mixing import Mixer, compute_temperature_weights
from churnlake.llm.queries import (
    MIX_EXPONENT,
    SHARDS,
    TOXIC_FROM,
    read_corpus_table,
    train_toxicity_model,
)
from churnlake.llm.sharding import shuffle_into_shards, write_shards
from churnlake.session import build_session
from churnlake.sources.files import write_parquet
from churnlake.sources.storage import (
    OwnFolders,
    create_scratch_dir,
    short_lived_scratch,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return train_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs, TOXIC_FROM)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster, using a Jaccard threshold of 0.8 on 5-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with any benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature weights that downweight large sources, dropping any excess documents."""
    return Mixer(compute_temperature_weights(docs, MIX_EXPONENT)).mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents and assign each a ``shard`` and ``slot``."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared directory and read back. After the write, the
    stage's intermediate tables and the previous output are deleted, so at most two copies exist at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark, "pipeline")
    stage_dirs = OwnFolders(spark, scratch_dir)
    for name, stage in STAGES:
        dir_name = stage_dirs.new_name(name)
        with short_lived_scratch(spark):
            docs = write_parquet(
                stage(spark, docs, sf_dir), f"{scratch_dir}/{dir_name}"
            )
        stage_dirs.remove_all_but({dir_name})
    return docs


def main() -> None:
    """Run the pipeline and write one folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("target", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.target)


if __name__ == "__main__":
    main()
