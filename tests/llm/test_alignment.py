import hashlib
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skillsift.llm import queries
from skillsift.llm.alignment import (
    align_tokens,
    count_links,
    load_tokenizers,
    parse_groups,
)
from skillsift.llm.perfect_hash import PerfectHash
from skillsift.llm.pieces import read_model_file
from skillsift.llm.tokenizer_pair import TokenizerFiles, tokenizer_pair
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_random_ids,
    random_text,
    with_edge_case_ids,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)

PATHS = queries.default_byte_level_tokenizer(), queries.default_piece_model()
FILES = TokenizerFiles(*map(read_model_file, PATHS))
A = Tokenizer.from_file(PATHS[0])
B = SentencePieceProcessor(model_file=PATHS[1])
A.encode_special_tokens = True


def plain_alignment(text):
    """Compute reference alignment groups and links by encoding the whole text at once."""
    if not text or "▁" in text:
        return [], []
    a, b = A.encode(f" {text}", add_special_tokens=False), B.encode(text)
    b_sizes = (
        1 if B.is_byte(n) else len(B.id_to_piece(n).replace("▁", " ").encode())
        for n in b
    )
    a_index_by_byte = [index for index, token in enumerate(a.tokens) for _ in token]
    b_index_by_byte = [index for index, size in enumerate(b_sizes) for _ in range(size)]
    overlaps, a = (
        list(dict.fromkeys(zip(a_index_by_byte, b_index_by_byte, strict=True))),
        a.ids,
    )
    starts = [
        curr
        for prev, curr in pairwise(overlaps)
        if prev[0] != curr[0] and prev[1] != curr[1]
    ]
    bounds = pairwise([(0, 0), *starts, (len(a), len(b))])
    return [(a[i:k], b[j:m]) for (i, j), (k, m) in bounds], [
        (a[i], b[j]) for i, j in overlaps
    ]


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def brute_force_alignment(rows):
    alignments = [plain_alignment(text) for _, text in rows]
    counts = Counter(link for _, links in alignments for link in links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    pairs = [(a, b, count, count == max_counts[b]) for (a, b), count in counts.items()]
    return sorted(pairs, key=repr), [
        {
            "doc_id": doc_id,
            "groups": written(groups),
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": len(links),
            "n_best": sum(counts[link] == max_counts[link[1]] for link in links),
            "count_sum": sum(counts[link] for link in links),
        }
        for (doc_id, _), (groups, links) in zip(rows, alignments)
    ]


@given(st.sets(st.integers(0, 2**62), max_size=300), st.sets(st.integers(0, 2**62)))
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(keys, probe_keys):
    known_keys, unknown_keys = (
        np.array(list(key_set), np.int64) for key_set in (keys, probe_keys - keys)
    )
    index = PerfectHash(known_keys)
    assert sorted(index.slots(known_keys)) == list(range(len(keys)))
    assert (index.slots(unknown_keys) == -1).all()


EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0 　​▁aàb.'1語\U0001f600",
    "'s",
    "<s>",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_per_word_alignment_matches_whole_text_alignment(texts):
    aligned = tokenizer_pair(FILES).align(
        pa.array([text and f" {text}" for text in texts])
    )
    groups, links = zip(*map(plain_alignment, texts))
    assert aligned.written_groups().to_pylist() == list(map(written, groups))
    packed_links = aligned.links_by_text(
        np.ones(len(aligned.links.values), bool)
    ).to_pylist()
    assert [
        [divmod(pair, 1 << 32) for pair in pairs] for pairs in packed_links
    ] == list(links)


@pytest.mark.parametrize("max_hashed", [1 << 20, 300, 0])
def test_link_counts_match_brute_force_for_any_max_hashed(spark, max_hashed):
    rng = random.Random(21)
    texts = [random_text(rng, 80) for _ in range(20)] + [
        random_text(rng, 30_000),
        "語x" * 5_000,
        "a▁b c",
    ]
    rows = with_edge_case_ids(assign_random_ids([*texts, *EDGE_CASE_TEXTS, texts[0]]))
    docs_df = make_documents_df(spark, rows).repartition(5)
    tokenizers = load_tokenizers(spark, *PATHS)
    counts = count_links(docs_df, tokenizers, max_hashed)
    expected_pairs, expected = brute_force_alignment(rows)

    assert (0 < len(counts.hashed.value.counts) <= max_hashed) == bool(max_hashed)
    assert (counts.rare is None) == (max_hashed >= len(expected_pairs))
    assert collect_sorted_tuples(counts.table(spark)) == expected_pairs
    assert_same_rows(
        collect_dicts(align_tokens(docs_df, tokenizers, counts).drop("text")), expected
    )


def test_groups_round_trip_for_both_tokenizers_and_unseen_pairs_count_zero(spark):
    text = "Tokenizers disagree: 12345."
    tokenizers = load_tokenizers(spark, *PATHS)
    counts = count_links(make_documents_df(spark, [(0, "elsewhere")]), tokenizers)
    aligned_df = align_tokens(
        make_documents_df(spark, [(1, text), (2, None)]), tokenizers, counts
    )
    text_row, null_row = collect_dicts(
        aligned_df.withColumn("groups", parse_groups()).orderBy("doc_id")
    )
    ids = {
        side: list(accumulate(group[side] for group in text_row["groups"]))[-1]
        for side in "ab"
    }
    assert (A.decode(ids["a"]), B.decode(ids["b"])) == (f" {text}", text)
    assert (text_row["n_best"], text_row["count_sum"], null_row["groups"]) == (0, 0, [])


def test_query_matches_brute_force(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_data, "documents")
    ]
    _, expected = brute_force_alignment(rows)
    for row in expected:
        groups = row.pop("groups")
        row["groups_sha256"] = groups and hashlib.sha256(groups.encode()).hexdigest()
    assert_same_rows(
        collect_dicts(queries.token_alignments(spark, sample_data)), expected
    )
