"""Build training batches from raw documents: filter by quality and language, deduplicate, and pack.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the previous stage's full output and fits its
thresholds or model on that data. All stages but the last preserve the input columns. See each stage's operator for
how it handles nulls, empty or very long texts, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from bidloom.llm import exact_dedup, jaccard, language, packing, quality
from bidloom.llm.bpe import ByteBpeTokenizer
from bidloom.llm.queries import read_table
from bidloom.llm.selection import is_held_out
from bidloom.sources.batches import BatchTable
from bidloom.sources.folders import Folder
from bidloom.sources.scratch import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return quality.drop_low_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as any of the corpus's labelled languages."""
    return language.drop_unidentified(
        docs, language.train_language_id_model(docs.filter(~is_held_out()))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping the document with the largest ID in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each cluster."""
    return jaccard.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each BPE token sequence to a batch and slot."""
    return packing.pack_batches(docs, ByteBpeTokenizer(spark).count())


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents.parquet``. Each result is written as Parquet and read again.

    By default the results lie in a scratch folder that ends with the application. In ``output_dir`` they stay, a
    folder per stage, and running again goes on after the last finished stage. Give each corpus its own folder.
    """
    docs = read_table(spark, sf_dir)
    output = Folder(spark, output_dir or create_scratch_folder(spark, "pipeline"))
    for name, stage in STAGES:
        stage_table = BatchTable(output / name, "doc_id bigint")
        if not stage_table.batches():
            with scratch_scope():
                stage_table.append(stage(spark, docs, sf_dir), name)
        docs = spark.read.parquet(stage_table.batches()[-1].folder.path)
    return docs
