"""Queries that run each text operator on a full table in a data directory with production settings.

The operators return text, spans and token ids. These queries reduce that output to counts and
digests, which are small enough to store and compare across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    inline_outer,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from shelfwise.llm import (
    decontamination,
    licenses,
    packing,
    quality,
    repeats,
    simhash,
    toxicity,
)
from shelfwise.llm.chat import audit_conversations, format_conversations, text_parts
from shelfwise.llm.documents import fold
from shelfwise.llm.token_files import read_token_files, write_token_files
from shelfwise.llm.tokens import Vocabulary
from shelfwise.llm.urls import UrlFilter
from shelfwise.runtime.scratch import resolve_output_folder

TOXICITY_THRESHOLD = 0.7
# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match; a document with none gets a row with null match fields."""
    matches = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return matches.select("doc_id", inline_outer("matches"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap by matched words and matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_matches(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by dropping all repeats of at least 200 bytes."""
    return repeats.find_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    pieces = pack_for_training(read_table(spark, data_dir, "documents"))
    crc = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` as ``packed_sequences`` does and return the pieces with their token ids."""
    vocabulary = Vocabulary.from_file("byte_bpe_50k.json", tokenizer_dir, end_id=0)
    return packing.pack_documents(docs, vocabulary)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Export all documents to seekable token files, then read them back for per-document checksums."""
    output_dir = resolve_output_folder(spark, target)
    vocabulary = Vocabulary.from_file("word_bpe_49k.json", tokenizer_dir, end_id=2)
    write_token_files(read_table(spark, data_dir, "documents"), vocabulary, output_dir)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = fold(3) == 1
    train_labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", "toxic")
    )
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, train_labels)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_words",
        "spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules certified for its language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.assess_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule."""
    rules = spark.createDataFrame(
        list(URL_RULES), "verdict string, host string, path string"
    )
    return UrlFilter(rules).judge(read_table(spark, data_dir, "pages"))


def format_and_audit_chat(
    turns: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format chat turns into conversations and return digests of the round-tripped output.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    vocabulary = Vocabulary.from_file(
        "byte_bpe_50k.json", tokenizer_dir, literal_specials=True
    )
    turns_with_parts = turns.select(
        "conv_id", "turn", "role", text_parts("text").alias("parts")
    )
    return audit_conversations(format_conversations(turns_with_parts, vocabulary))
