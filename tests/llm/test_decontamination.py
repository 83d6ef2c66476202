import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skillsift.llm import queries, sql
from skillsift.llm.decontamination import decontaminate
from skillsift.llm.fm_index import FmIndex, WaveletTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_random_ids,
    random_text,
    run_duckdb_query,
    with_edge_case_ids,
)
from tests.support import (
    assert_same_rows,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)

SYMBOLS = st.lists(st.integers(2, 9) | st.just(300), min_size=1, max_size=150)


def create_items_df(spark, rows):
    return create_df(spark, "item_id string, text string", rows)


def reference_tokenize(text):
    content = (text or "").encode()
    return list(re.finditer(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", content.lower()))


def brute_force_decontaminate(rows, items, window_size):
    item_ids_by_window = {}
    for id_, text in items:
        words = tuple(match[0] for match in reference_tokenize(text))
        for i in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_window.setdefault(words[i : i + window_size], set()).add(id_)
    lengths = set(map(len, item_ids_by_window))
    for id_, text in rows:
        tokens = reference_tokenize(text)
        words = tuple(match[0] for match in tokens)
        hit_indices = set()
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[i : i + length]):
                    hit_indices.update(range(i, i + length))
                    matched_ids |= item_ids - {None}
        removed_offsets = set()
        for i in hit_indices:
            removed_offsets.update(
                range(tokens[i].start(), tokens[i + (i + 1 in hit_indices)].end())
            )
        kept_text = (
            text
            and bytes(
                b for i, b in enumerate(text.encode()) if i not in removed_offsets
            ).decode()
        )
        yield [id_, len(words), len(hit_indices), sorted(matched_ids), kept_text]


@given(SYMBOLS)
def test_wavelet_ranks_match_brute_force(symbols):
    tree = WaveletTree(np.array(symbols))
    positions = np.arange(len(symbols) + 1)
    for symbol in set(symbols):
        n_smaller = sum(other < symbol for other in symbols)
        ranks = tree.sorted_rank(positions, np.full_like(positions, symbol))
        assert ranks.tolist() == [
            n_smaller + symbols[:i].count(symbol) for i in positions
        ]


@given(SYMBOLS, st.integers(1, 4))
def test_fm_index_occurrences_match_brute_force(symbols, length):
    pattern = symbols[::-1][:length]
    index = FmIndex(np.array(symbols))
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_reports_and_removes_contaminated_spans(spark):
    items = [
        ("long", "One two, three four FIVE"),
        ("short", "é six"),
        ("none", "?!"),
        (None, "x"),
    ]
    texts = ["Zéro; two-three four five… é (six) x.", "one two", "three", "É six"]
    result_df = decontaminate(
        make_documents_df(spark, enumerate(texts)), create_items_df(spark, items), 3
    )
    contaminated, *clean_rows = collect_dicts(result_df.orderBy("doc_id"))
    assert (
        contaminated["n_words"],
        contaminated["n_hit"],
        contaminated["item_ids"],
    ) == (8, 6, ["long", "short"])
    assert [tuple(span.values()) for span in contaminated["hit_spans"]] == [
        (1, 4, 7, 21),
        (5, 8, 30, 40),
    ]
    assert contaminated["kept_text"] == "Zéro;  five… ."
    assert all(
        row["n_hit"] == 0 and row["kept_text"] == row["text"] for row in clean_rows
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 700, "block_bytes": 9_000}])
def test_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(22)
    long_item = random_text(rng, 2_300)
    repetitive_item = "la " * 12
    items = [
        (f"q{n % 25}", random_text(rng, rng.randint(1, 25), "abc")) for n in range(30)
    ]
    items += [
        ("long", long_item),
        ("loop", repetitive_item),
        (None, "x"),
        ("null", None),
        ("q0", items[1][1]),
    ]
    texts = [
        f"{random_text(rng, 20, 'abc')} {text.upper()}, {random_text(rng, 3)}"
        for _, text in items[:12]
    ]
    texts += [" ".join(text.split()[2:13]) for _, text in items[12:30]]
    texts += [
        f"{random_text(rng, 40_000)} {long_item[3_000:]}",
        repetitive_item * 500,
        "la " * 9,
        "la " * 9,
    ]
    rows = with_edge_case_ids(assign_random_ids([*texts, *EDGE_CASE_TEXTS]))

    result_df = decontaminate(
        make_documents_df(spark, rows).repartition(3),
        create_items_df(spark, items),
        **sizes,
    )
    columns = ["doc_id", "n_words", "n_hit", "item_ids", "kept_text"]
    assert_same_rows(
        map(list, collect_sorted_tuples(result_df, *columns)),
        brute_force_decontaminate(rows, items, 10),
    )


def test_empty_benchmark_produces_no_hits(spark):
    result_df = decontaminate(
        make_documents_df(spark, [(1, "two words")]), create_items_df(spark, [])
    )
    assert collect_sorted_tuples(result_df, "n_words", "n_hit", "item_ids") == [
        (2, 0, [])
    ]


def test_corpus_is_scanned_once_without_shuffle(spark, sample_data, capsys):
    queries.benchmark_overlaps(spark, sample_data).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )


def test_query_matches_reference_sql(spark, sample_data):
    actual = collect_dicts(queries.benchmark_overlaps(spark, sample_data))
    assert_same_rows(actual, run_duckdb_query(sample_data, sql.BENCHMARK_OVERLAPS))
    assert any(row["contaminated"] for row in actual)
