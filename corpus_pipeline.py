"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: ``docs`` is the previous stage's output and ``sf_dir`` is the directory
with the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.llm import packing
from postloom.llm.decontamination import drop_contaminated
from postloom.llm.line_templates import LineTemplateFilter
from postloom.llm.near_duplicates import NearDuplicateDetector
from postloom.llm.quality import (
    fit_quality_filter,
    select_labelled_documents,
    compute_rule_statistics,
)
from postloom.llm.tables import read_corpus_table
from postloom.llm.tokenizing import resolve_vocabulary_file
from postloom.operators.lineage import materialize_result

VOCABULARY_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or that the isolation forest flags as anomalous."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return fit_quality_filter(
        compute_rule_statistics(select_labelled_documents(docs, labels)), labels
    ).keep(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate recurring lines, keeping each only in its first document, and drop documents left empty.

    Removing every occurrence would also empty all documents in a large cluster of near-duplicates.
    """
    deduplicated = LineTemplateFilter(keep_first=True).drop_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a 0.8 similarity threshold on five-word shingles."""
    return NearDuplicateDetector(min_percent=80, shingle_words=5).keep_one(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with benchmark items."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token IDs and position in a sequence."""
    return packing.pack_pieces(
        packing.tokenize_and_split(
            docs, resolve_vocabulary_file(VOCABULARY_FILE), EOS_TOKEN_ID
        )
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
