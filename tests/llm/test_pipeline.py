import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from skillsift.llm.language_id import fit_language_model
from skillsift.llm.queries import CORPUS_SCHEMAS, default_piece_model
from skillsift.operators.staging import stage
from tests.llm.corpus import random_text
from tests.support import create_df, collect_dicts


def run_all_stages(spark, docs):
    for _, transform in corpus_pipeline.PIPELINE_STAGES:
        docs = stage(transform(spark, docs, "unused"))
        yield docs


@pytest.fixture(scope="module")
def staged(spark):
    rng = random.Random(17)
    alphabets = {"xx": "abcde", "yy": "uvwxyz", "zz": "klmnop"}
    langs = [*alphabets] * 10
    texts = [random_text(rng, 100, alphabets[lang]) for lang in langs]
    edge_cases = {
        30: "1234 5678",
        31: None,
        32: " ".join(random_text(rng, 30, alphabet) for alphabet in alphabets.values()),
        33: texts[0],
        34: f"{texts[1]}!\n{random_text(rng, 20, alphabets['yy'])}",
        35: f"{texts[2]} klm nop",
        36: random_text(rng, 30_000, alphabets["xx"]),
    }
    rows = [
        (n, text, lang, f"s{n % 3}", len(text))
        for n, (text, lang) in enumerate(zip(texts, langs))
    ]
    rows += [
        rows[3],
        *((id_, text, None, None, None) for id_, text in edge_cases.items()),
    ]
    docs = create_df(spark, CORPUS_SCHEMAS["documents"], rows)
    docs = docs.withColumns(
        dict.fromkeys(["score", "kept", "kept_text", "position"], lit("mine"))
    )
    return docs.columns, [
        collect_dicts(result_df) for result_df in run_all_stages(spark, docs)
    ]


def test_each_stage_removes_expected_documents(staged):
    _, (language_rows, line_dedup_rows, near_dedup_rows, mixed_rows, encoded_rows) = (
        staged
    )
    id_counts = [
        Counter(row["doc_id"] for row in rows)
        for rows in (
            language_rows,
            line_dedup_rows,
            near_dedup_rows,
            mixed_rows,
            encoded_rows,
        )
    ]
    assert id_counts[0] == Counter([*range(30), 3, 33, 34, 35, 36])
    assert id_counts[0] - id_counts[1] == Counter([33])
    assert id_counts[1] - id_counts[2] == Counter([3, 35])
    assert set(id_counts[3]) <= set(id_counts[2]) and all(
        id_counts[3][id_] == 3 for id_ in range(30)
    )
    assert id_counts[4] == id_counts[3] and all(
        row["round_trip"] for row in encoded_rows
    )
    (shortened_row,) = (row for row in line_dedup_rows if row["doc_id"] == 34)
    assert len(shortened_row["text"].split()) == 20 and shortened_row["n_chars"] == len(
        shortened_row["text"]
    )


def test_sequence_numbers_follow_source_mix_order(spark):
    rows = [(n, "word " * (1 + n % 7), "xx", f"s{n % 3}", None) for n in range(300)]
    mixed_df = corpus_pipeline.mix_sources(
        spark, create_df(spark, CORPUS_SCHEMAS["documents"], rows), ""
    )
    encoded_rows = collect_dicts(corpus_pipeline.encode(spark, stage(mixed_df), ""))
    actual = sorted((row["sequence_no"], row["doc_id"]) for row in encoded_rows)
    assert actual == list(enumerate(row.doc_id for row in mixed_df.collect()))


def test_columns_pass_through_all_stages_but_the_last(staged):
    columns, results = staged
    for row in (row for rows in results[:-1] for row in rows):
        assert list(row) == columns and {row[name] for name in columns[5:]} == {"mine"}


def test_unlabeled_corpus_is_filtered_only_when_model_is_provided(spark, caplog):
    rows = [(1, "some words", None, "web", 10), (2, "123", None, "web", 3)]
    docs = create_df(spark, CORPUS_SCHEMAS["documents"], rows)
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2
    assert "No document has a language" in caplog.text
    model = fit_language_model(docs.withColumn("lang", lit("xx")))
    assert corpus_pipeline.keep_known_languages(spark, docs, "", model).count() == 1


def test_empty_input_produces_empty_output(spark):
    empty_df = create_df(spark, CORPUS_SCHEMAS["documents"], [])
    assert [result_df.count() for result_df in run_all_stages(spark, empty_df)] == [
        0
    ] * 5


def test_output_documents_have_no_duplicate_lines(spark, sample_data):
    processor = SentencePieceProcessor(model_file=default_piece_model())
    rows = collect_dicts(corpus_pipeline.run(spark, sample_data))
    texts = {row["doc_id"]: processor.decode(row["piece_ids"]) for row in rows}
    lines = [
        line for text in texts.values() for line in text.split("\n") if line.strip()
    ]
    assert len(texts) > 500 and len(lines) == len(set(lines))
