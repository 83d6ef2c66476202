"""Task-local alignment of two tokenizers: encode a batch with both and merge the token boundaries.

Neither tokenizer produces a token in which a visible character is followed by a space. A batch is
therefore split into words at those positions, each with its leading space, and only distinct words
are aligned. Each worker caches the token ids of recent words and encodes only cache misses.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skillsift.functions.text import WHITE_SPACE
from skillsift.llm.arrays import (
    TextBatch,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
)

# Concatenate words before encoding to amortize the fixed cost of each tokenizer call.
_WORDS_PER_LINE = 32
_LINES_PER_CALL = 256

_CACHE_BYTES = 24 << 20

_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(s.encode()[-2:]) for s in WHITE_SPACE if not s.isascii()
]


class TokenizerFiles(NamedTuple):
    """A byte-level BPE tokenizer in the JSON format of `tokenizers`, and a SentencePiece model."""

    byte_level: bytes
    sentence_piece: bytes


class Alignment(NamedTuple):
    """Token alignments for a batch. Each list array holds one list per distinct word.

    `words` holds the word indices of all texts that have tokens, and `text_offsets` marks where each
    text starts. A link is the packed id pair `a << 32 | b`; a group holds the id lists `a` and `b`.
    """

    words: np.ndarray
    text_offsets: np.ndarray
    a_ids: pa.ListArray
    b_ids: pa.ListArray
    links: pa.ListArray
    groups: pa.ListArray

    def totals(
        self, lists: pa.ListArray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the list elements across each text's words, or sum their `weights` if given."""
        offsets = lists.offsets.to_numpy()
        word_totals = np.diff(
            offsets if weights is None else sizes_to_offsets(weights)[offsets]
        )
        return np.diff(sizes_to_offsets(word_totals[self.words])[self.text_offsets])

    def pair_counts(self) -> pa.Table:
        """Count the links for each pair of token ids."""
        word_counts = np.bincount(self.words, minlength=len(self.links))
        counts = np.repeat(word_counts, self.links.value_lengths())
        links = pa.table({"pair": self.links.values, "count": counts}).filter(
            counts > 0
        )
        sums = links.group_by("pair", use_threads=False).aggregate([("count", "sum")])
        return sums.rename_columns(links.column_names)

    def links_by_text(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's links, filtered by `mask`."""
        word_offsets = sizes_to_offsets(mask)[self.links.offsets.to_numpy()]
        word_links = to_list_array(self.links.values.filter(mask), word_offsets).take(
            self.words
        )
        return to_list_array(
            word_links.values, word_links.offsets.to_numpy()[self.text_offsets]
        )

    def written_groups(self) -> pa.StringArray:
        """Serialize each text's groups in the format `a1,a2|b1;a3|b2,b3`."""
        sides = (
            ids.cast(pa.list_(pa.string())) for ids in self.groups.values.flatten()
        )
        groups = pc.binary_join_element_wise(
            *(pc.binary_join(ids, ",") for ids in sides), "|"
        )
        words = pc.binary_join(
            to_list_array(groups, self.groups.offsets.to_numpy()), ";"
        )
        return pc.binary_join(
            to_list_array(words.take(self.words), self.text_offsets), ";"
        )


class _Vocabulary(NamedTuple):
    """The bytes of each token id, and a batch encoder for texts that start with a space."""

    surfaces: pa.BinaryArray
    ids_of: Callable[[list[str]], list[list[int]]]

    def encode(self, lines: pa.BinaryArray) -> tuple[pa.ListArray, np.ndarray]:
        """Return each line's token ids and whether they round-trip to the original bytes."""
        batches = (
            lines[start:][:_LINES_PER_CALL]
            for start in range(0, len(lines), _LINES_PER_CALL)
        )
        encoded = (
            self.ids_of(batch.view(pa.string()).to_pylist()) for batch in batches
        )
        ids = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        tokens = to_list_array(self.surfaces.take(ids.values), ids.offsets.to_numpy())
        return ids, np.array(pc.equal(pc.binary_join(tokens, b""), lines))

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(
            pc.binary_length(self.surfaces).to_numpy()[ids], dtype=np.int64
        )


class TokenizerPair:
    def __init__(self, files: TokenizerFiles):
        self._a = _load_byte_level_vocabulary(files.byte_level)
        self._b = _load_sentencepiece_vocabulary(files.sentence_piece)
        tokens = b"\n".join(
            chain(self._a.surfaces.to_pylist(), self._b.surfaces.to_pylist())
        )
        self._cuts_at_spaces = not len(_word_starts(np.frombuffer(tokens, np.uint8)))
        self._recent = self._encode(pa.array([], pa.binary()))

    def align(self, texts: pa.Array) -> Alignment:
        """Align empty or space-prefixed texts. Texts that do not round-trip get no tokens."""
        batch = TextBatch.of(texts)
        is_boundary = np.zeros(len(batch.data) + 1, bool)
        if self._cuts_at_spaces:
            is_boundary[_word_starts(batch.data)] = True
        # SentencePiece cannot encode a lone space, so keep a trailing space with the last word.
        is_boundary[batch.offsets - 1] = False
        is_boundary[batch.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        dict_encoded = TextBatch(batch.data, bounds).to_arrow().dictionary_encode()
        a_ids, b_ids = self._ids(dict_encoded.dictionary)
        has_no_ids = a_ids.value_lengths().to_numpy() == 0

        words = dict_encoded.indices.to_numpy()
        offsets = np.searchsorted(bounds, batch.offsets)
        is_lossless = np.diff(sizes_to_offsets(has_no_ids[words])[offsets]) == 0
        return Alignment(
            words[np.repeat(is_lossless, np.diff(offsets))],
            sizes_to_offsets(np.diff(offsets) * is_lossless),
            a_ids,
            b_ids,
            *self._overlay(a_ids, b_ids),
        )

    def _ids(self, words: pa.BinaryArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        if self._recent.nbytes > _CACHE_BYTES:
            self._recent = self._encode(words[:0])
        word_idx = pc.index_in(self._recent["word"], words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(word_idx) + np.arange(len(misses))
        self._recent = pa.concat_batches(
            [self._recent, self._encode(words.take(misses))]
        )
        return self._recent["a"].take(cache_idx), self._recent["b"].take(cache_idx)

    def _encode(self, words: pa.BinaryArray) -> pa.RecordBatch:
        """Return each `word` with token ids `a` and `b`, which are empty unless both round-trip."""
        texts, num_words = TextBatch.of(words), len(words)
        is_boundary = (
            np.arange(num_words + 1) % (_WORDS_PER_LINE if self._cuts_at_spaces else 1)
            == 0
        )
        is_boundary[1:] |= ~_follows_visible(texts.data, texts.offsets[1:])
        is_boundary[-1] = True
        bounds = np.flatnonzero(is_boundary)
        lines = self._spelled(texts, bounds[:-1], np.diff(bounds))

        is_lossless = np.zeros(num_words, bool)
        is_lossless[
            concat_ranges(lines["first"].to_numpy(), lines["count"].to_numpy())
        ] = True
        retry_idx = np.flatnonzero(~is_lossless)
        recovered = self._spelled(texts, retry_idx, np.ones_like(retry_idx))
        is_lossless[recovered["first"].to_numpy()] = True
        lines = pa.concat_tables([lines, recovered]).sort_by("first")
        word_offsets = sizes_to_offsets(np.diff(texts.offsets) * is_lossless)
        columns = {"word": words}
        for side, vocabulary in (("a", self._a), ("b", self._b)):
            ids = pc.list_flatten(lines[side]).to_numpy()
            columns[side] = to_list_array(
                ids, vocabulary.ends(ids).searchsorted(word_offsets, "right")
            )
        return pa.record_batch(columns)

    def _spelled(
        self, words: TextBatch, starts: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Encode runs of words, keeping only those that round-trip through both tokenizers."""
        lines = words.excerpts(
            words.offsets[starts], words.offsets[starts + counts]
        ).to_arrow()
        (a_ids, a_lossless), (b_ids, b_lossless) = self._a.encode(
            lines
        ), self._b.encode(lines)
        runs = pa.table({"first": starts, "count": counts, "a": a_ids, "b": b_ids})
        return runs.filter(a_lossless & b_lossless)

    def _overlay(self, a_ids: pa.ListArray, b_ids: pa.ListArray) -> list[pa.ListArray]:
        """Split each word into links at every token boundary and groups at shared boundaries."""
        a = a_ids.values.to_numpy()
        b = b_ids.values.to_numpy()
        a_ends, b_ends = self._a.ends(a), self._b.ends(b)
        word_offsets = np.insert(a_ends, 0, 0)[a_ids.offsets]
        is_a_end, is_b_end = np.zeros((2, word_offsets[-1] + 1), bool)
        is_a_end[a_ends] = is_b_end[b_ends] = True
        link_ends = np.flatnonzero(is_a_end | is_b_end)
        is_a_end = is_a_end[link_ends]
        is_b_end = is_b_end[link_ends]
        a_offsets = sizes_to_offsets(is_a_end)
        b_offsets = sizes_to_offsets(is_b_end)
        links = a[a_offsets[:-1]].astype(np.int64) << 32 | b[b_offsets[:-1]]
        bounds = np.flatnonzero(np.insert(is_a_end & is_b_end, 0, True))
        groups = to_struct_array(
            a=to_list_array(a, a_offsets[bounds]), b=to_list_array(b, b_offsets[bounds])
        )
        outputs = (links, link_ends), (groups, link_ends[is_a_end & is_b_end])
        return [
            to_list_array(values, ends.searchsorted(word_offsets, "right"))
            for values, ends in outputs
        ]


@functools.lru_cache(maxsize=2)
def tokenizer_pair(files: TokenizerFiles) -> TokenizerPair:
    """Load the tokenizers once per worker and cache them across tasks."""
    return TokenizerPair(files)


def _load_byte_level_vocabulary(content: bytes) -> _Vocabulary:
    # Disable tokenizer parallelism because each task has a single core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    # Entries store visible Latin-1 bytes as is and map the rest to code points from U+0100 onward.
    invisible_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(invisible_bytes, 0x100))
    entries = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_bytes = [
        entry.translate(byte_decoder).encode("latin-1", "replace") for entry in entries
    ]

    def encode_batch(lines: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ]

    return _Vocabulary(pa.array(token_bytes), encode_batch)


def _load_sentencepiece_vocabulary(content: bytes) -> _Vocabulary:
    model = SentencePieceProcessor(model_proto=content)

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def encode_batch(lines: list[str]) -> list[list[int]]:
        """Encode lines without their leading space, which the model adds itself."""
        return model.encode([line[1:] for line in lines], num_threads=1)

    return _Vocabulary(
        pa.array(map(decode_token, range(len(model))), pa.binary()), encode_batch
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data == 0x20)
    return spaces[_follows_visible(data, spaces) & (spaces > 0)]


def _follows_visible(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position follows neither a control character nor Unicode whitespace."""
    last_byte = data[positions - 1]
    second_last_byte = data[positions - 2].astype(np.uint16)
    return (last_byte > 0x20) & ~np.isin(
        second_last_byte << 8 | last_byte, _UNICODE_SPACE_SUFFIXES, kind="table"
    )
