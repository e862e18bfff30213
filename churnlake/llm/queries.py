"""Predefined ``(spark, data_dir) -> DataFrame`` queries over a directory of corpus tables, with production settings."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.chat import build_chat_segments, build_training_examples
from churnlake.llm.credentials import DETECTORS, find_secrets
from churnlake.llm.decontamination import build_contamination_report
from churnlake.llm.html_extraction import extract_main_text
from churnlake.llm.jaccard import cluster_near_duplicates
from churnlake.llm.mixing import Mixer, compute_temperature_weights
from churnlake.llm.sharding import shuffle_into_shards
from churnlake.llm.substrings import remove_repeated_passages
from churnlake.llm.top_k import top_k_search
from churnlake.llm.toxicity import ToxicityModel
from churnlake.sources.files import table_location

SHARDS = 8
TOXIC_FROM = 0.7
# Scale a large source's weight with the square root of its size so it does not dominate the mix.
MIX_EXPONENT = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_location(data_dir, name))


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out the labels of a third of the ids for evaluation."""
    return ToxicityModel.fit(documents, labels.filter(~_is_held_out()))


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum after shuffling into shards of equal row count."""
    return shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (F.zeroifnull(F.octet_length("text")).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report how much text was repeated and removed."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("has_repeats", F.col("repeated_bytes") > 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return (
        train_toxicity_model(documents, read_corpus_table(spark, data_dir, "labels"))
        .score(documents)
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "score",
            (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
            F.size("passages").alias("n_passages"),
        )
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a digest for strong detectors.

    Strong detectors report the whole match, so an assignment spans from its name to the end of its value.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    strong_kinds = [detector.kind for detector in DETECTORS if not detector.is_weak]
    detectors = [
        replace(detector, whole_match=not detector.is_weak) for detector in DETECTORS
    ]
    return find_secrets(
        read_corpus_table(spark, data_dir, "documents"), detectors
    ).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_findings(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every 20th id, quantizing components in steps of 1/64."""

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(64 * component.cast("double"))
        )

    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    return top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single text, with its training spans and first validation error, if any."""
    return build_training_examples(
        build_chat_segments(read_corpus_table(spark, data_dir, "conversations"))
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot in a fair interleaving of the sources and whether it is included in the mix."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source"
    )
    return Mixer(compute_temperature_weights(documents, MIX_EXPONENT)).schedule(
        documents
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing up to two token substitutions."""
    return build_contamination_report(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
