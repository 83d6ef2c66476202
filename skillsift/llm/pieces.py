"""Encode texts as SentencePiece ids and decode ids back to text.

The `sentencepiece` package is used only to load the model and normalise texts. Each batch is split
into words, and `piece_lattice` tokenizes the distinct words together.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from skillsift.llm.arrays import (
    TextBatch,
    code_points,
    to_list_array,
    sizes_to_offsets,
    sliced_udf,
    iter_slices,
    to_struct_array,
)
from skillsift.llm.columns import null_to_empty, with_struct_fields
from skillsift.llm.piece_lattice import Lattice
from skillsift.session import ship_package

MAX_MODEL_BYTES = 64 << 20

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"

_SLICE_BYTES = 4 << 20
_SLICE_IDS = 1 << 18


def read_model_file(path: str) -> bytes:
    """Read a tokenizer file on the driver, raising ValueError if it is too large to broadcast."""
    with open(path, "rb") as file:
        content = file.read(MAX_MODEL_BYTES + 1)
    if len(content) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer.")
    return content


def load_model(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a unigram or BPE model file to the executors."""
    ship_package(spark)
    return spark.sparkContext.broadcast(read_model_file(path))


def encode_pieces(
    docs: DataFrame, model: Broadcast[bytes], verify: bool = False
) -> DataFrame:
    """Tokenize each text and add `piece_ids` and `n_pieces`, without BOS or EOS tokens.

    If `verify` is set, also add `round_trip`: whether decoding the ids reproduces the text exactly.

    The ids match SentencePiece's output for models without user-defined pieces. Out-of-vocabulary
    characters use byte fallback if the model supports it; otherwise each run becomes one unknown
    id. Ties between segmentations go to the one with the longer last piece. Null and empty texts
    produce no ids, and invalid UTF-8 is replaced before encoding. Rows are processed independently,
    and empty input gives empty output. Texts are never truncated, even if they have no spaces.
    Other columns are preserved unless their names collide with an output column.
    """

    def encode(texts: pa.Array) -> pa.StructArray:
        codec = _get_codec(model.value)
        ids = codec.encode(texts)
        fields = {"piece_ids": ids, "n_pieces": ids.value_lengths().cast(pa.int64())}
        if verify:
            decoded = [codec.decode(ids[rows]) for rows in iter_slices(ids, _SLICE_IDS)]
            fields["round_trip"] = pc.equal(pa.concat_arrays(decoded), texts)
        return to_struct_array(**fields)

    schema = "piece_ids array<int>, n_pieces bigint" + ", round_trip boolean" * verify
    content = make_valid_utf8(null_to_empty("text")).cast("binary")
    return with_struct_fields(docs, sliced_udf(encode, schema, _SLICE_BYTES)(content))


def decode_pieces(
    df: DataFrame, model: Broadcast[bytes], output_col: str = "text"
) -> DataFrame:
    """Decode `piece_ids` into `output_col`, giving the text as normalised by the model.

    Null and empty lists decode to an empty string. Control ids and null elements are skipped.
    Unknown and out-of-range ids decode to the model's unknown symbol, and invalid UTF-8 to U+FFFD.
    """
    decode = sliced_udf(
        lambda ids: _get_codec(model.value).decode(ids), "binary", _SLICE_IDS
    )
    return df.withColumn(
        output_col, make_valid_utf8(decode("piece_ids").cast("string"))
    )


class _PieceCodec:
    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        ids = list(range(len(model)))
        self._pieces = model.id_to_piece(ids)
        self._byte_ids = np.flatnonzero(model.is_byte(ids))
        special_checks = [
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        ]
        self._normal_ids = np.flatnonzero(
            ~np.any([check(ids) for check in special_checks], axis=0)
        ).tolist()
        self._adds_space = model.normalize("a").startswith(_SPACE_MARKER)
        spans_words = re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}").search
        self._splits_at_spaces = not any(
            spans_words(self._pieces[id_]) for id_ in self._normal_ids
        )

    @functools.cached_property
    def _lattice(self) -> Lattice:
        scores = self._model.get_score(self._normal_ids)
        # BPE scores are integer ranks, whereas unigram scores are log probabilities.
        is_bpe = all(score.is_integer() for score in scores)
        return Lattice([self._pieces[id_] for id_ in self._normal_ids], scores, is_bpe)

    @functools.cached_property
    def _surfaces(self) -> pa.BinaryArray:
        """Lookup table of decoded bytes for all ids, followed by their start-of-text variants."""
        inner = [b""] * len(self._pieces)
        inner[self._model.unk_id()] = self._model.decode(
            [self._model.unk_id()]
        ).encode()
        for value, id_ in enumerate(self._byte_ids):
            inner[id_] = bytes([value])
        leading = inner.copy()
        for id_ in self._normal_ids:
            inner[id_] = self._pieces[id_].replace(_SPACE_MARKER, " ").encode()
            leading[id_] = inner[id_].removeprefix(b" " * self._adds_space)
        return pa.array(inner + leading)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [self._model.normalize(text) for text in texts.to_pylist()]
        words, word_offsets = self._words(
            TextBatch.of(pa.array(normalized, pa.binary()))
        )
        dict_encoded = words.dictionary_encode()
        ids = self._split(dict_encoded.dictionary).take(dict_encoded.indices)
        values = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()[word_offsets]
        if len(self._byte_ids):
            return to_list_array(values, offsets)
        keep_mask = np.ones(len(values) + 1, bool)
        keep_mask[1:-1] = (values[1:] != values[:-1]) | (
            values[1:] != self._model.unk_id()
        )
        keep_mask[offsets] = True
        return to_list_array(
            values[keep_mask[:-1]], sizes_to_offsets(keep_mask)[offsets]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        flat_ids = id_lists.flatten()
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = flat_ids.fill_null(0).to_numpy().astype(np.int64)
        ids[(ids < 0) | (ids >= len(self._pieces))] = self._model.unk_id()
        has_surface = (pc.binary_length(self._surfaces).to_numpy() > 0)[ids]
        positions = np.flatnonzero(
            has_surface & flat_ids.is_valid().to_numpy(zero_copy_only=False)
        )
        ids = ids[positions]
        offsets = np.searchsorted(positions, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += len(self._pieces)
        surfaces = TextBatch.of(self._surfaces.take(ids))
        return TextBatch(surfaces.data, surfaces.offsets[offsets]).to_arrow()

    def _words(self, texts: TextBatch) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts before each run of spaces and return the words and per-text word offsets.

        Texts are left unsplit if any piece in the vocabulary spans a word boundary.
        """
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._splits_at_spaces:
            data, (first, second, third) = texts.data, _SPACE_MARKER.encode()
            is_space = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[: len(is_space)] = is_space
            is_boundary[3 : len(is_space)] &= ~is_space[:-3]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = TextBatch(texts.data, boundaries).to_arrow().view(pa.string())
        return words, np.searchsorted(boundaries, texts.offsets)

    def _split(self, words: pa.StringArray) -> pa.ListArray:
        points, sizes = code_points(words)
        paths = self._lattice.best_paths(points, sizes)
        counts = (paths >= 0).astype(np.int64)
        is_unknown = paths == self._lattice.unknown
        if len(self._byte_ids):
            counts[is_unknown] = np.digitize(
                points[is_unknown], [0, 0x80, 0x800, 0x10000]
            )
        id_lookup = np.array([*self._normal_ids, self._model.unk_id()], np.int32)
        ids = id_lookup[np.repeat(paths, counts)]
        if len(self._byte_ids):
            oov_bytes = points[is_unknown].tobytes().decode("utf-32-le").encode()
            ids[ids == self._model.unk_id()] = self._byte_ids[
                np.frombuffer(oov_bytes, np.uint8)
            ]
        return to_list_array(ids, sizes_to_offsets(counts)[sizes_to_offsets(sizes)])


@functools.lru_cache(maxsize=2)
def _get_codec(content: bytes) -> _PieceCodec:
    """Return the model's codec, cached per worker so its lookup tables are reused across tasks."""
    return _PieceCodec(content)
