"""Tests for repeated word window and byte string removal against a brute-force reference."""

import os
import random
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skillsift.llm import queries, sql
from skillsift.llm.arrays import TextBatch
from skillsift.llm.repeated_bytes import remove_repeated_bytes
from skillsift.llm.repeated_windows import remove_repeated_windows
from skillsift.llm.run_length_index import RunLengthIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_random_ids,
    random_text,
    perturb_text,
    split_words,
    run_duckdb_query,
    with_edge_case_ids,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)


def brute_force_remove_repeats(rows, tokenize, length):
    """Yield the ID, all tokens, retained tokens and removed spans for each row."""
    sequences = [(id_, tokenize(text)) for id_, text in rows]
    first_doc_ids = {}
    for id_, tokens in sorted(row for row in sequences if row[0] is not None):
        for pos in range(len(tokens) - length + 1):
            first_doc_ids.setdefault(tokens[pos : pos + length], id_)
    for id_, tokens in sequences:
        removed = [False] * len(tokens)
        for pos in range(len(tokens) - length + 1 if id_ is not None else 0):
            if first_doc_ids[tokens[pos : pos + length]] < id_:
                removed[pos : pos + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(removed)), removed.__getitem__)
            if is_removed
        ]
        retained = [
            token for token, is_removed in zip(tokens, removed) if not is_removed
        ]
        yield id_, tokens, retained, [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ]


def utf8(text):
    return (text or "").encode()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base = random_text(rng, 200)
    passage = random_text(rng, 70)
    long_text = random_text(rng, 45_000)
    texts = [
        *(perturb_text(rng, base, rng.randint(0, 4)) for _ in range(25)),
        *(
            f"{random_text(rng, rng.randint(0, 60))}\n{passage}\t {random_text(rng, 9)}"
            for _ in range(40)
        ),
        *(
            " ".join(base.split()[9 : 9 + count])
            for count in (49, 50, 51)
            for _ in range(2)
        ),
        *(random_text(rng, 80, "ab").replace("b", "") for _ in range(5)),
        *("0123456789" * 6)[:49].join(["", "|", ""]).split("|"),
        *["9876543210" * 5] * 2,
        *["la " * 700, "la " * 60, "la di " * 300, f"{passage} {passage}"],
        base.replace(" ", "\n "),
        base.upper(),
        long_text,
        f"{long_text[-900:]} {long_text[262_000:263_000]}",
        *EDGE_CASE_TEXTS,
    ]
    return with_edge_case_ids(assign_random_ids(texts))


@pytest.mark.parametrize(("window", "first_length"), [(50, 13), (7, 1)])
def test_word_removal_matches_brute_force(spark, rows, window, first_length):
    actual = collect_dicts(
        remove_repeated_windows(make_documents_df(spark, rows), window, first_length)
    )
    expected = brute_force_remove_repeats(
        rows, lambda text: tuple(split_words(text)), window
    )
    assert_same_rows(
        (
            [id_, split_words(kept_text), *rest]
            for id_, _, kept_text, *rest in (row.values() for row in actual)
        ),
        (
            [id_, retained, len(words), len(words) - len(retained), spans]
            for id_, words, retained, spans in expected
        ),
    )


@pytest.mark.parametrize(
    "options",
    [
        {"length": 50},
        {"length": 50, "shard_bytes": 100, "segment_bytes": 333},
        {"length": 9},
    ],
    ids=["usual", "crowded routes and many segments", "short strings"],
)
def test_byte_removal_matches_brute_force(spark, rows, options):
    cleaned_df = remove_repeated_bytes(make_documents_df(spark, rows), **options).drop(
        "text"
    )
    assert_same_rows(
        (list(row.values()) for row in collect_dicts(cleaned_df)),
        (
            [id_, bytes(retained), len(data), len(data) - len(retained), spans]
            for id_, data, retained, spans in brute_force_remove_repeats(
                rows, utf8, options["length"]
            )
        ),
    )


def test_retained_words_preserve_whitespace(spark):
    rows = [(1, "b c"), (2, " a\n\nb  c\td\ne b c ")]
    cleaned_df = remove_repeated_windows(make_documents_df(spark, rows), window=2)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "kept_text") == [
        (1, "b c"),
        (2, " a\n\nd\ne "),
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab\x00", min_size=1, max_size=40), min_size=1, max_size=6))
def test_matching_statistics_return_longest_match_among_smaller_suffixes(texts):
    pointers, lengths = RunLengthIndex(
        TextBatch.of(pa.array(texts))
    ).matching_statistics(cap=11)
    joined = "".join(f"{text.replace(chr(0), '0')}$" for text in texts)

    def match_length(a, b):
        return len(os.path.commonprefix([joined[a:], joined[b:]]).split("$")[0][:11])

    for pos in range(len(joined)):
        smaller_suffixes = [
            other for other in range(len(joined)) if joined[other:] < joined[pos:]
        ]
        assert lengths[pos] == max(
            (match_length(pos, other) for other in smaller_suffixes), default=0
        )
        assert not lengths[pos] or match_length(pos, pointers[pos]) == lengths[pos]


def test_duplicate_texts_add_at_most_two_index_runs():
    text = random_text(random.Random(5), 300)
    single_index, duplicated_index = (
        RunLengthIndex(TextBatch.of(pa.array([text] * copies))) for copies in (1, 40)
    )
    assert len(duplicated_index.run_rows) <= len(single_index.run_rows) + 2


def test_repeated_passages_query_matches_sql(spark, sample_data):
    actual = collect_dicts(queries.repeated_passages(spark, sample_data))
    assert_same_rows(actual, run_duckdb_query(sample_data, sql.REPEATED_PASSAGES))


def test_repeated_byte_strings_query_matches_brute_force(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_data, "documents")
    ]
    assert_same_rows(
        (
            list(row.values())
            for row in collect_dicts(queries.repeated_byte_strings(spark, sample_data))
        ),
        (
            [
                id_,
                len(data),
                len(data) - len(retained),
                len(spans),
                sha256(bytes(retained)).hexdigest(),
            ]
            for id_, data, retained, spans in brute_force_remove_repeats(rows, utf8, 50)
        ),
    )
