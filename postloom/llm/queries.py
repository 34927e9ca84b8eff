"""Training data jobs. Each job applies one operator to a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.llm import packing, token_files, warc
from postloom.llm.decontamination import find_benchmark_overlaps
from postloom.llm.html_extraction import extract_main_text
from postloom.llm.licences import scan_licences
from postloom.llm.line_templates import LineTemplateFilter
from postloom.llm.near_duplicates import NearDuplicateDetector
from postloom.llm.quality import fit_quality_filter, compute_rule_statistics
from postloom.llm.tables import read_corpus_table
from postloom.llm.tokenizing import ID_BYTES, resolve_vocabulary_file
from postloom.llm.url_filters import classify_urls, build_rule_table
from postloom.operators.lineage import materialize
from postloom.sources.folders import resolve_output_folder

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify document quality using fixed rules and an isolation forest calibrated on labelled documents."""
    stats_df = materialize(
        compute_rule_statistics(read_corpus_table(spark, data_dir, "documents"))
    )
    verdicts_df = fit_quality_filter(
        stats_df, read_corpus_table(spark, data_dir, "labels")
    ).judge(stats_df)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document by fuzzy matching its passages against known licence texts."""
    return scan_licences(read_corpus_table(spark, data_dir, "documents"))


def line_dedup(
    spark: SparkSession, data_dir: str, *, min_docs: int = LineTemplateFilter.min_docs
) -> DataFrame:
    """Remove boilerplate lines whose template appears in many distinct documents."""
    return LineTemplateFilter(min_docs).deduplicate(
        read_corpus_table(spark, data_dir, "documents")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules: Sequence[tuple[str, str]] = URL_RULES
) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to its host's link graph scores."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), build_rule_table(spark, rules)
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Export token ids to Arrow files, then read back each document's offset, token count and checksum."""
    folder = resolve_output_folder(spark, "tokens", out_dir)
    docs_df = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs_df,
        folder,
        tokenizer or resolve_vocabulary_file("word_bpe_49k.json"),
        end_id,
    )
    return token_files.read_token_files(spark, folder).selectExpr(
        "doc_id",
        "start",
        f"octet_length(ids) DIV {ID_BYTES} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding navigation, ads and comments."""
    extracted_df = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, min_percent: int = 85
) -> DataFrame:
    """Group near-duplicate documents and select a canonical document to keep from each group."""
    return NearDuplicateDetector(min_percent).groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    end_id: int = 0,
    capacity: int = packing.CAPACITY,
) -> DataFrame:
    """Pack documents into as few training sequences as possible and return each piece's position and checksum."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    pieces_df = packing.tokenize_and_split(
        docs_df,
        tokenizer or resolve_vocabulary_file("byte_bpe_50k.json"),
        end_id,
        capacity,
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def archive_pages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write pages to seekable, indexed WARC files with deduplicated payloads and return the manifest."""
    return warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        resolve_output_folder(spark, "archives", out_dir),
    )


def normalise_archives(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rewrite a directory's gzipped WARC files for random access to records and return the manifest."""
    return warc.normalise_archives(
        warc.list_archives(spark, data_dir),
        resolve_output_folder(spark, "archives", out_dir),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items and summarise the matching items."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlaps(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
