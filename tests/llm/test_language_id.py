import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from skillsift.llm import queries
from skillsift.llm.arrays import GOLDEN_RATIO_64
from skillsift.llm.chain_model import ChainModel, PackedSequences, TokenBatch
from skillsift.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    split_words,
)
from tests.support import (
    create_df,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)

# Three synthetic languages that share most of their letters.
ALPHABETS = {"aa": "aaabcdeik", "bb": "abcdeeeiö", "cc": "abcdeiiiж"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [
        (random_text(rng, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(40)
    ]
    rows += [(None, "aa"), ("123", "digits"), (random_text(rng, 50), None), rows[0]]
    return fit_language_model(create_df(spark, "text string, lang string", rows))


def predictions(spark, model, texts):
    return collect_dicts(
        identify_languages(make_documents_df(spark, enumerate(texts)), model).orderBy(
            "doc_id"
        )
    )


def reference_word_scores(model, word):
    """Score a word for each language by summing its affix, n-gram and lexicon feature weights."""
    letters = "".join(filter(str.isalpha, word.lower()))
    slot_bits = model.lexicons.slot_bits

    def hash_feature(ngram, feature_type):
        hashed = 0
        for value in [*map(ord, ngram), feature_type]:
            hashed = (hashed + value) * int(GOLDEN_RATIO_64) % 2**64
        return hashed >> 64 - slot_bits

    lengths = range(1, min(len(letters), 4) + 1)
    slots = [hash_feature(letters[:n], 1) for n in lengths] + [
        hash_feature(letters[-n:], 2) for n in lengths
    ]
    for n in lengths[:3]:
        slots += [
            hash_feature(letters[i : i + n], 0) for i in range(len(letters) - n + 1)
        ]
    lexicon_mask = (
        model.lexicons.hashes == TokenBatch.of(pa.array([word])).spelling_hashes()[0]
    )
    slots += list(2**slot_bits + np.flatnonzero(model.lexicons.listed[lexicon_mask]))
    scores = model.weights[:, slots].sum(axis=1, dtype=float)
    return np.maximum(scores - scores.max(), -30)


def brute_force_identify_language(model, text):
    scores = [
        reference_word_scores(model, word)
        for word in split_words(text)
        if any(map(str.isalpha, word))
    ]
    if not scores:
        return "und", 0
    lang_weights = np.zeros(len(model.languages))
    for labels in product(range(len(lang_weights)), repeat=len(scores)):
        path_score = sum(score[label] for score, label in zip(scores, labels))
        path_score += sum(
            float(model.transitions[transition]) for transition in pairwise(labels)
        )
        lang_weights += np.exp(path_score) * np.bincount(
            labels, minlength=len(lang_weights)
        )
    return model.languages[lang_weights.argmax()], pytest.approx(
        lang_weights.max() / lang_weights.sum(), abs=2e-4
    )


def test_predictions_match_brute_force(spark, model):
    rng = random.Random(12)

    def make_word():
        word = random_text(rng, 1, rng.choice(list(ALPHABETS.values())))
        return rng.choice([word, word, word.upper(), f"({word}),", "42"])

    texts = [" ".join(make_word() for _ in range(rng.randint(1, 6))) for _ in range(60)]
    texts += [
        text
        for text in EDGE_CASE_TEXTS
        if len(split_words(text)) <= 6 and len(text or "") < 999
    ]
    actual = [
        (row["lang_pred"], row["score"]) for row in predictions(spark, model, texts * 2)
    ]
    assert actual == [brute_force_identify_language(model, text) for text in texts] * 2


def test_detects_language_switch_and_predicts_majority_language(spark, model):
    rng = random.Random(10)
    parts = [
        random_text(rng, 30, ALPHABETS["aa"]),
        "12 ?",
        random_text(rng, 70, ALPHABETS["cc"]),
    ]
    (prediction,) = predictions(spark, model, [f"  {' '.join(parts)}"])
    assert prediction["lang_pred"] == "cc" and prediction["score"] == pytest.approx(
        0.7, abs=0.05
    )
    first_span, second_span = prediction["lang_spans"]
    assert (
        first_span["lang"],
        first_span["start"],
        second_span["lang"],
        second_span["end"],
    ) == ("aa", 0, "cc", 102)
    assert abs(first_span["end"] - 30) <= 4


def test_learned_transitions_favor_same_language(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_only_texts_without_letters_are_undetermined(spark, model):
    actual = predictions(
        spark, model, [None, "", " \n", "12 + ½ \U0001f600", "日本語", "1x\x00"]
    )
    assert all(
        (r["lang_pred"], r["score"], r["lang_spans"]) == ("und", 0, [])
        for r in actual[:4]
    )
    assert all(r["lang_pred"] in ALPHABETS and 0 < r["score"] <= 1 for r in actual[4:])


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(11)
    text = f"{random_text(rng, 20_000, ALPHABETS['aa'])} {random_text(rng, 30_000, ALPHABETS['bb'])}"
    long_text_pred, long_word_pred = predictions(spark, model, [text, "жi" * 200_000])
    assert long_text_pred["lang_pred"] == "bb" and long_text_pred[
        "score"
    ] == pytest.approx(0.6, abs=0.05)
    assert long_word_pred["lang_pred"] == "cc"


@pytest.mark.parametrize(
    ("rows", "lang"), [([], "und"), ([("some words", "xx")], "xx")]
)
def test_handles_empty_or_minimal_training_data(spark, rows, lang):
    model = fit_language_model(create_df(spark, "text string, lang string", rows))
    assert predictions(spark, model, ["more words"])[0]["lang_pred"] == lang


def test_learns_hundreds_of_languages(spark):
    rng = random.Random(13)
    alphabets = {
        f"l{n}": "".join(chr(0x4E00 + 4 * n + i) for i in range(4)) for n in range(300)
    }
    rows = [
        (random_text(rng, 40, alphabet), lang) for lang, alphabet in alphabets.items()
    ]
    model = fit_language_model(create_df(spark, "text string, lang string", rows), 100)
    actual = predictions(
        spark,
        model,
        [random_text(rng, 20, alphabet) for alphabet in alphabets.values()],
    )
    assert [row["lang_pred"] for row in actual] == list(alphabets)


def test_training_sample_is_stratified_by_language_and_uses_full_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(
        ChainModel, "fit", lambda segments, languages, _: list(zip(segments, languages))
    )
    rows = [(f"w{n} " * 900, "big" if n else "small") for n in range(50)] * 2
    labeled_segments = fit_language_model(
        create_df(spark, "text string, lang string", rows), sample_documents=6
    )
    word_counts = Counter(
        (word, lang) for segment, lang in labeled_segments for word in segment.split()
    )
    assert set(word_counts.values()) == {900}
    assert Counter(lang for _, lang in word_counts) == {"big": 3, "small": 1}


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(12)
    emissions = rng.random((3, 8))
    transitions = rng.random((3, 3))
    lengths = np.array([3, 0, 4, 1])
    expected_marginals = np.zeros((3, 8))
    expected_counts = np.zeros((3, 3))
    for tokens in np.split(np.arange(8), [3, 7]):
        paths = list(product(range(3), repeat=len(tokens)))
        weights = np.array(
            [
                emissions[p, tokens].prod() * transitions[p[:-1], p[1:]].prod()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            expected_marginals[path, tokens] += probability
            for transition in pairwise(path):
                expected_counts[transition] += probability
    sequences = PackedSequences(lengths)
    marginals, counts = sequences.forward_backward(
        emissions[:, sequences.token], transitions, with_moves=True
    )
    assert np.allclose(
        marginals, expected_marginals[:, sequences.token]
    ) and np.allclose(counts, expected_counts)


def test_held_out_accuracy(spark, sample_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_data, "documents")
    }
    held_out_df = queries.document_languages(spark, sample_data).where("held_out")
    is_correct = [
        labels[id_] == lang
        for id_, lang in collect_sorted_tuples(held_out_df, "doc_id", "lang_pred")
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.98
