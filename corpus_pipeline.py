"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns. Null,
empty and duplicate rows are handled as documented by each operator in ``shelfwise.llm``, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from shelfwise.llm.decontamination import remove_contaminated
from shelfwise.llm.quality import remove_low_quality
from shelfwise.llm.queries import pack_for_training, read_table
from shelfwise.llm.repeats import remove_repeated_passages
from shelfwise.llm.simhash import remove_near_duplicates
from shelfwise.llm.stages import run_stages
from shelfwise.runtime.filesystem import HadoopPath
from shelfwise.runtime.scratch import resolve_output_folder

TABLES = ("documents", "labels", "benchmark")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return remove_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return remove_near_duplicates(docs, shingle_words=4, radius=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte passage and drop documents that become empty.

    ``n_chars`` is recomputed from the text, and is null where the text is null.
    """
    deduplicated = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram or an entire item from the benchmark."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences, with their token ids and a checksum."""
    return pack_for_training(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, checkpointing each stage as Parquet under ``target``.

    A rerun with the same target and unchanged tables skips completed stages.
    Use a new target after changing a stage's logic.
    """
    table_paths = (HadoopPath(spark, f"{sf_dir}/{name}.parquet") for name in TABLES)
    input_signature = (
        "\n".join(path.signature() for path in table_paths) if target else ""
    )
    docs = read_table(spark, sf_dir, "documents")
    return run_stages(
        STAGES, docs, sf_dir, resolve_output_folder(spark, target), input_signature
    )
