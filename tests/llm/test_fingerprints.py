import base64
import random
import zlib
from itertools import pairwise

from pyspark.sql.functions import col

from skillsift.llm.fingerprints import fingerprint_similarity, with_fingerprint
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import create_df, collect_dicts, collect_sorted_tuples


def compute_similarity_scores(spark, pairs):
    df = create_df(
        spark,
        "n bigint, a string, b string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    df = with_fingerprint(with_fingerprint(df, "a", "a"), "b", "b")
    return [
        row[0]
        for row in df.orderBy("n").select(fingerprint_similarity("a", "b")).collect()
    ]


def test_identical_texts_match_and_null_is_treated_as_empty(spark):
    assert (
        compute_similarity_scores(
            spark, [(text, text) for text in EDGE_CASE_TEXTS] + [(None, "")]
        )
        == [1.0] * 9
    )
    assert collect_sorted_tuples(
        with_fingerprint(make_documents_df(spark, [(1, None)])), "fingerprint"
    ) == [("3::",)]


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(1)
    text = random_text(rng, 2000)
    other = random_text(rng, 2000)
    midpoint = len(text) // 2
    insertion_score, half_overlap_score, unrelated_score = compute_similarity_scores(
        spark,
        [
            (text, f"a new opening {text}"),
            (text, text[:midpoint] + other[midpoint:]),
            (text, other),
        ],
    )
    assert (
        insertion_score > 0.9
        and 0.25 < half_overlap_score < 0.75
        and unrelated_score < 0.15
    )


def test_long_text_is_not_truncated_and_signature_length_is_bounded(spark):
    rng = random.Random(2)
    text = random_text(rng, 400_000)
    texts = [text, text[: -len(text) // 4] + random_text(rng, 100_000), "ab" * 500_000]
    fingerprints = dict(
        collect_sorted_tuples(
            with_fingerprint(make_documents_df(spark, enumerate(texts))),
            "doc_id",
            "fingerprint",
        )
    )
    assert fingerprints[0] != fingerprints[1]
    assert all(
        len(part) <= 64
        for fingerprint in fingerprints.values()
        for part in fingerprint.split(":")
    )


def test_signatures_are_compared_at_a_common_block_size(spark):
    cases = {
        ("6:abcd:xy", "6:abed:zz"): 0.75,
        ("12:wxyz:q", "6:abcdefgh:wxy"): 0.75,
        ("6:abcdefgh:wx", "12:wxyz:q"): 0.5,
        ("6:abcd:xy", "24:abcd:xy"): 0.0,
        ("3::", "3:ab:c"): 0.0,
        ("3::", None): None,
    }
    scored_df = create_df(spark, "a string, b string", cases).withColumn(
        "s", fingerprint_similarity(col("a"), "b")
    )
    assert {(row["a"], row["b"]): row["s"] for row in collect_dicts(scored_df)} == cases


def reference_fingerprint(text):
    data = (text or "").encode()
    first_end_by_hash = {}
    golden_ratio_64 = 0x9E3779B97F4A7C15
    for end in range(1, len(data) + 1):
        window = b"\xff" + data[max(end - 7, 0) : end].rjust(7, b"\0")
        mixed = int.from_bytes(window, "little") * golden_ratio_64 % 2**64
        first_end_by_hash.setdefault(
            (mixed ^ mixed >> 32) * golden_ratio_64 % 2**64 >> 32, end
        )

    def find_boundaries(block_size):
        return [
            end
            for window_hash, end in first_end_by_hash.items()
            if window_hash < 2**32 // block_size
        ]

    def compute_signature(block_size):
        checksums = (
            zlib.crc32(data[a:b])
            for a, b in pairwise([0, *find_boundaries(block_size), len(data)])
            if a < b
        )
        return "".join(
            base64.b64encode(bytes([checksum % 64 << 2])).decode()[0]
            for checksum in checksums
        )

    block_size = next(3 << n for n in range(32) if len(find_boundaries(3 << n)) < 64)
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def test_matches_reference_and_distinguishes_repetitive_texts(spark):
    rng = random.Random(3)
    repetitive_texts = [f"{random_text(rng, 7)}\n" * 100 for _ in range(200)]
    texts = [
        *repetitive_texts,
        *EDGE_CASE_TEXTS,
        *(random_text(rng, size) for size in (9, 30, 400, 5_000)),
    ]
    fingerprints = dict(
        collect_sorted_tuples(
            with_fingerprint(make_documents_df(spark, enumerate(texts))).drop("doc_id")
        )
    )
    assert fingerprints == {text: reference_fingerprint(text) for text in texts}
    assert len({fingerprints[text] for text in repetitive_texts}) == 200
    assert max(compute_similarity_scores(spark, pairwise(repetitive_texts))) < 0.5
