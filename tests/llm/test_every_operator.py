"""Contract tests for all operators: empty input is supported and extra columns pass through."""

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from skillsift.llm.alignment import align_tokens, count_links, load_tokenizers
from skillsift.llm.curriculum import sample_documents
from skillsift.llm.decontamination import decontaminate
from skillsift.llm.fingerprints import with_fingerprint
from skillsift.llm.language_id import fit_language_model, identify_languages
from skillsift.llm.line_dedup import remove_repeated_lines
from skillsift.llm.near_duplicates import group_near_duplicates
from skillsift.llm.pieces import encode_pieces, load_model
from skillsift.llm.quality import apply_cascade, standard_rules, with_quality_metrics
from skillsift.llm.queries import (
    default_byte_level_tokenizer,
    default_piece_model,
    ramped_schedules,
)
from skillsift.llm.repeated_bytes import remove_repeated_bytes
from skillsift.llm.repeated_windows import remove_repeated_windows
from skillsift.llm.url_filter import filter_urls
from tests.llm.corpus import random_text
from tests.support import create_df, collect_dicts, collect_sorted_tuples

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, url string"


def aligned(docs, **options):
    paths = default_byte_level_tokenizer(), default_piece_model()
    tokenizers = load_tokenizers(docs.sparkSession, *paths)
    return align_tokens(docs, tokenizers, count_links(docs, tokenizers, **options))


def against_itself(docs, **options):
    return decontaminate(docs, docs.withColumn("item_id", col("doc_id")), **options)


OPERATORS = {
    "fingerprints": with_fingerprint,
    "near duplicates": group_near_duplicates,
    "languages": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "windows": remove_repeated_windows,
    "bytes": remove_repeated_bytes,
    "curriculum": lambda docs: sample_documents(docs, ramped_schedules(docs)),
    "quality": lambda docs: apply_cascade(with_quality_metrics(docs), standard_rules()),
    "lines": remove_repeated_lines,
    "pieces": lambda docs: encode_pieces(
        docs, load_model(docs.sparkSession, default_piece_model()), True
    ),
    "urls": lambda docs: filter_urls(docs, docs.withColumn("bad", col("doc_id") > 1)),
    "alignment": aligned,
    "alignment with rare pairs": lambda docs: aligned(docs, max_hashed=20),
    "decontamination": against_itself,
    "decontamination in blocks": lambda docs: against_itself(docs, block_bytes=1_000),
}

# Column names that the operators use internally, plus names that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "text_hash _step _STEPX_doc_id digest node data offset start end block line place lot stream "
    "words group route count domain weights pair pairs text_digest passage a.b `"
).split()


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_nulls_and_conflicting_columns(spark, name):
    empty_df = OPERATORS[name](create_df(spark, DOCS_SCHEMA, []))
    assert not collect_dicts(empty_df)

    row = (1, random_text(random.Random(16), 60), "xx", "web", "http://a.example/")
    rows_with_nulls = [
        tuple(None if i == null_index else v for i, v in enumerate(row))
        for null_index in range(5)
    ]
    rows = [row, row, (2, *row[1:]), *rows_with_nulls, (None,) * 5]
    result_columns = empty_df.columns[5:]
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, *result_columns], lit("mine")
    )
    actual = collect_dicts(
        OPERATORS[name](create_df(spark, DOCS_SCHEMA, rows).withColumns(extra_columns))
    )
    assert sorted((tuple(r.values())[:5] for r in actual), key=repr) == sorted(
        rows, key=repr
    )
    assert all(
        r.keys() == {*empty_df.columns, *CONFLICTING_COLUMN_NAMES} for r in actual
    )
    assert all(
        (r[column] == "mine") == (column not in result_columns)
        for r in actual
        for column in extra_columns
    )


@pytest.mark.parametrize(
    "name",
    [
        "fingerprints",
        "languages",
        "windows",
        "pieces",
        "quality",
        "alignment",
        "decontamination",
    ],
)
def test_handles_invalid_utf8(spark, name):
    docs = create_df(
        spark, DOCS_SCHEMA, [(n, None, "xx", None, None) for n in range(2)]
    )
    # Synthetic input: a truncated UTF-8 sequence between two words.
    malformed_df = docs.withColumn("text", lit(b"good \xe2\x96 words").cast("string"))
    assert (
        len(
            collect_sorted_tuples(
                OPERATORS[name](malformed_df).drop("text", "kept_text")
            )
        )
        == 2
    )


@pytest.mark.parametrize("name", ["quality", "lines"])
def test_plans_have_no_python_udfs_or_cartesian_products(
    spark, name, monkeypatch, capsys
):
    def explain_and_write(writer, path, original_write=DataFrameWriter.parquet):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    docs = create_df(
        spark,
        DOCS_SCHEMA,
        [(n, "x" * 200 + str(n), None, None, None) for n in range(2)],
    )
    OPERATORS[name](docs.repartition(2)).explain()
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans
    assert not any(node in plans for node in ("Python", "Pandas", "Arrow", "Cartesian"))
