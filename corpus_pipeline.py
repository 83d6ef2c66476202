"""Preprocess raw documents into a tokenized training data mixture.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns, and every stage returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from skillsift.llm.chain_model import ChainModel
from skillsift.llm.columns import WORD_PATTERN, apply_preserving_columns
from skillsift.llm.curriculum import mix_documents, with_sequence_no
from skillsift.llm.language_id import fit_language_model, identify_languages
from skillsift.llm.line_dedup import remove_repeated_lines
from skillsift.llm.near_duplicates import drop_near_duplicates
from skillsift.llm.pieces import encode_pieces, load_model
from skillsift.llm.queries import default_piece_model, ramped_schedules, read_corpus
from skillsift.llm.steps import settled
from skillsift.session import apply_defaults, build_session

log = logging.getLogger(__name__)

MIN_LANGUAGE_SHARE = 0.5

# A Python worker needs up to 50x its batch size in memory, on top of the JVM's earlier allocations.
WORKER_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model: ChainModel | None = None
) -> DataFrame:
    """Keep documents in which a single language accounts for at least half of the words.

    If `model` is omitted, one is fitted on the rows with a non-null `lang`. If the model has no
    languages, a warning is logged and all rows are kept. Otherwise, texts that are null or have no
    letters are dropped. Duplicate rows are treated identically. Text is never truncated, and other
    columns are preserved regardless of name.
    """

    def filter_by_language(df: DataFrame) -> DataFrame:
        language_model = model or fit_language_model(df)
        if not language_model.languages:
            log.warning(
                "No document has a language to learn from, so none is rejected."
            )
            return df
        return identify_languages(df, language_model).where(
            col("score") >= MIN_LANGUAGE_SHARE
        )

    apply_defaults(spark, WORKER_SETTINGS)
    return apply_preserving_columns(docs, ["text", "lang"], filter_by_language)


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and recompute `n_chars`.

    Documents with null text or no remaining words are dropped. Duplicate rows are treated
    identically. Text is never truncated, and other columns are preserved regardless of name.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        text = col("kept_text")
        deduped = remove_repeated_lines(df).where(text.rlike(WORD_PATTERN))
        return deduped.withColumns(
            {"text": text, "n_chars": length(text).cast("bigint")}
        )

    return apply_preserving_columns(
        docs, ["doc_id", "text", "n_chars"], deduplicate_lines
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ID per cluster.

    Documents without words are always kept. Text is never truncated, and other columns are
    preserved regardless of name.
    """
    apply_defaults(spark, WORKER_SETTINGS)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero to three times to match the mixture.

    A null source counts as its own source, texts without words are dropped, and duplicate rows are
    sampled together. Text is never truncated, and other columns are preserved regardless of name.
    """
    return mix_documents(docs, ramped_schedules(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its piece IDs, round-trip check and training order position.

    Null text is treated as an empty string, and each duplicate row gets its own `sequence_no`.
    Text is never truncated, and extra columns are dropped.
    """
    apply_defaults(spark, WORKER_SETTINGS)
    model = load_model(spark, default_piece_model())
    return encode_pieces(with_sequence_no(docs), model, verify=True).select(
        "doc_id", "lang", "source", "n_pieces", "piece_ids", "round_trip", "sequence_no"
    )


PIPELINE_STAGES: list[
    tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
] = [
    ("language_id", keep_known_languages),
    ("line_dedup", keep_first_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage_fn in PIPELINE_STAGES:
        docs = settled(partial(stage_fn, spark))(docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, mix and encode a corpus."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the Parquet table to create")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
