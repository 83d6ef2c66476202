"""Predefined queries that run the corpus operators on `documents`, `pages` and `benchmark`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_size,
    col,
    crc32,
    greatest,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    trim,
    when,
)

from skillsift.llm.alignment import align_tokens, count_links, load_tokenizers
from skillsift.llm.collocations import select_top_collocations, score_collocations
from skillsift.llm.curriculum import sample_documents
from skillsift.llm.decontamination import decontaminate
from skillsift.llm.language_id import fit_language_model, identify_languages
from skillsift.llm.line_dedup import remove_repeated_lines
from skillsift.llm.near_duplicates import group_near_duplicates
from skillsift.llm.phrase_counts import frequent_phrases
from skillsift.llm.pieces import encode_pieces, load_model
from skillsift.llm.quality import (
    QualityMetrics,
    apply_cascade,
    base_rules,
    standard_rules,
    with_quality_metrics,
)
from skillsift.llm.repeated_bytes import remove_repeated_bytes
from skillsift.llm.repeated_windows import remove_repeated_windows
from skillsift.llm.url_filter import UrlRule, filter_urls
from skillsift.operators.ranking import rank_all
from skillsift.operators.staging import stage
from skillsift.session import SKEW_SETTINGS, apply_defaults
from skillsift.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    apply_defaults(spark, SKEW_SETTINGS)
    return spark.read.schema(CORPUS_SCHEMAS[table]).parquet(table_path(data_dir, table))


def default_piece_model() -> str:
    """Return the path of the 32,000-piece SentencePiece model in `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def default_byte_level_tokenizer() -> str:
    """Return the path of the 50,257-token byte-level tokenizer in `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ramped_schedules(docs: DataFrame) -> DataFrame:
    """Build source weight schedules that start equal and average 1, 2, 3, 1, ... in name order."""
    ranked = rank_all(
        docs.select("source").distinct(), [col("source").asc_nulls_last()]
    )
    mean_weight = (col("rank_no") - 1) % 3 + 1
    return ranked.select(
        "source", array(lit(1.0), 2.0 * mean_weight - 1).alias("weights")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    grouped = group_near_duplicates(read_corpus(spark, data_dir))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter `held_out` from training for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows found in earlier documents and hash the remaining text."""
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_windows(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and hash the remaining bytes."""
    return remove_repeated_bytes(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        array_size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document the ramped curriculum samples, ordered by first use."""
    docs = read_corpus(spark, data_dir)
    sampled = sample_documents(docs, ramped_schedules(docs))
    projected = stage(
        sampled.select("doc_id", "size", "source_size", "target", "taken", "positions")
    )
    return projected.orderBy(array_min("positions").asc_nulls_last(), "doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, with flags for failing a base rule and passing all rules."""
    docs = read_corpus(spark, data_dir)
    metrics = QualityMetrics.stored()
    base_failed = greatest(*(rule.rejects for rule in base_rules(metrics)))
    rules = standard_rules("text", metrics)
    evaluated = apply_cascade(with_quality_metrics(docs), rules, row_count=docs.count())
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    deduplicated = remove_repeated_lines(read_corpus(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_exact", "n_near", "kept_text")


def piece_round_trips(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as piece ids and check that they decode to the original text."""
    model = load_model(spark, model_path or default_piece_model())
    encoded = encode_pieces(read_corpus(spark, data_dir), model, verify=True)
    return encoded.select("doc_id", "n_pieces", "piece_ids", "round_trip")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. Pages that fail the quality rules count as bad for their host."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.dropna(subset="html").select(
        "page_id", "url", _extract_page_text("html").alias("text")
    )
    # Most pages pass every rule, so precomputing metrics is cheaper than evaluating them lazily.
    rules = standard_rules("text", QualityMetrics.stored())
    evaluated = apply_cascade(
        with_quality_metrics(texts), rules, key="page_id", row_count=pages.count()
    )
    outcomes = evaluated.select("url", (~col("kept")).alias("bad"))
    return filter_urls(pages, outcomes, URL_RULES).drop("url", "html")


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    byte_level_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Align each document's byte-level tokens with its pieces and report link frequency stats."""
    docs = read_corpus(spark, data_dir)
    paths = (
        byte_level_path or default_byte_level_tokenizer(),
        model_path or default_piece_model(),
    )
    tokenizers = load_tokenizers(spark, *paths)
    aligned = align_tokens(docs, tokenizers, count_links(docs, tokenizers))
    checksum = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    metric_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return aligned.select("doc_id", *metric_cols, checksum.alias("groups_sha256"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-word benchmark matches and summarise the matched items."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontaminate(read_corpus(spark, data_dir), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated two- or three-word phrases per language."""
    return select_top_collocations(
        score_collocations(frequent_phrases(read_corpus(spark, data_dir)))
    )


def _extract_page_text(html_col: str) -> Column:
    """Extract a page's approximate visible text, excluding its head, navigation and footer."""
    boilerplate_pattern = (
        r"(?is)<(head|script|style|nav|footer)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)"
    )
    line_break_pattern = r"<(?:p|br|div|li|h\d)\b[^<>]*+>"
    lines = regexp_replace(
        html_col, f"{boilerplate_pattern}|{line_break_pattern}", "\n"
    )
    return regexp_replace(lines, r"<[^<>]*+>|&#?\w++;", "")
