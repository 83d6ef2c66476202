"""Identify languages at the word level to support mixed-language documents."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from skillsift.llm.arrays import (
    Spans,
    segment_ids,
    run_offsets,
    sliced_udf,
    to_struct_array,
)
from skillsift.llm.chain_model import ChainModel, TokenBatch
from skillsift.llm.columns import WORD_PATTERN, with_struct_fields
from skillsift.operators.ranking import top_per_group
from skillsift.operators.staging import stage_with_count
from skillsift.session import ship_package

UNDETERMINED = "und"

_CHUNK_WORD_COUNTS = range(4, 33)

# Approximate size of a batch slice, measured as text bytes times the number of languages.
_SLICE_CELLS = 32 << 20


def fit_language_model(
    labelled: DataFrame, sample_documents: int = 1_000, iterations: int = 40
) -> ChainModel:
    """Fit the model on the full texts of a bounded, stratified sample of rows (text, lang).

    `sample_documents` is split evenly across all languages, with at least one text per language.
    Texts are sampled by hash. Rows with a null language or no letters are ignored, and duplicate
    texts count once.
    """
    rows = labelled.select(make_valid_utf8("text").alias("text"), "lang").dropna()
    rows = rows.where(col("text").rlike(r"\p{L}"))
    text_hash = xxhash64("text")
    text_counts, num_languages = stage_with_count(
        rows.groupBy("lang").agg(approx_count_distinct(text_hash).alias("texts"))
    )
    quota = max(sample_documents // max(num_languages, 1), 1)
    # Oversample by a wide margin first, so only those candidates need to be ranked.
    is_candidate = text_hash / 2.0**64 + 0.5 <= (2 * quota + 30) / col("texts")
    candidates = (
        rows.join(text_counts, "lang")
        .where(is_candidate)
        .select("lang", "text")
        .distinct()
    )
    sample = (
        top_per_group(candidates, ["lang"], [text_hash], quota)
        .drop("rank_no")
        .collect()
    )
    rng = random.Random(0)
    examples = [
        (chunk, lang)
        for lang, text in sorted(sample)
        for chunk in _split_into_chunks(text, rng)
    ]
    rng.shuffle(examples)
    return ChainModel.fit(
        [chunk for chunk, _ in examples], [lang for _, lang in examples], iterations
    )


def identify_languages(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans`, predicted from the `text` column alone.

    Only words containing a letter are counted. `lang_pred` is the language with the highest
    expected fraction of those words, and `score` is that fraction. Ties are broken by language
    name. `lang_spans` holds the single-language spans as word index ranges.

    Texts that are null or have no letters are labelled `und`, with score 0 and no spans, as are all
    texts if the model had no training data. Rows are processed independently, and empty input gives
    empty output. Texts are never truncated. Other columns are preserved unless they share a name
    with an output column.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = "array<struct<start: int, end: int, lang: string>>"
    predict = sliced_udf(
        lambda texts: _predict_languages(texts, broadcast_model.value),
        f"lang_pred string, score double, lang_spans {spans_type}",
        _SLICE_CELLS // max(len(model.languages), 4),
    )
    text = make_valid_utf8("text") if model.languages else lit("")
    return with_struct_fields(docs, predict(text))


def _split_into_chunks(text: str, rng: random.Random) -> Iterator[str]:
    """Split a text into random-length chunks, keeping only words that contain a letter."""
    words = [
        word for word in re.findall(WORD_PATTERN, text) if any(map(str.isalpha, word))
    ]
    offsets = [0]
    while (offset := offsets[-1] + rng.choice(_CHUNK_WORD_COUNTS)) <= len(
        words
    ) - _CHUNK_WORD_COUNTS.start:
        offsets.append(offset)
    return (
        " ".join(words[start:end]) for start, end in pairwise([*offsets, len(words)])
    )


def _predict_languages(texts: pa.Array, model: ChainModel) -> pa.StructArray:
    tokens = TokenBatch.of(texts)
    languages = pa.array([*model.languages, UNDETERMINED])
    marginals = model.marginals(tokens) if len(tokens.spelling) else np.zeros((1, 0))
    text_idx = segment_ids(tokens.per_text)
    labels = marginals.argmax(axis=0)
    expected_counts = np.array(
        [np.bincount(text_idx, probs, len(texts)) for probs in marginals]
    )
    bounds = run_offsets(text_idx, labels)
    first, last = bounds[:-1], bounds[1:] - 1
    spans = Spans(text_idx[first], tokens.place[first], tokens.place[last] + 1)
    return to_struct_array(
        lang_pred=languages.take(
            np.where(
                tokens.per_text, expected_counts.argmax(axis=0), len(languages) - 1
            )
        ),
        score=(expected_counts.max(axis=0) / np.maximum(tokens.per_text, 1)).round(4),
        lang_spans=spans.to_arrow(len(texts), lang=languages.take(labels[first])),
    )
