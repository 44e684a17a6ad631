"""Exact token counts and ids, with a fast path for single-token pre-tokens.

Two lookups are precomputed from the tokenizer file before any text is read:

1. a table of byte pairs where a text can be split into pre-tokens without changing its tokenization;
2. the vocabulary entries that encode to exactly one token in isolation. Vocabulary membership is not enough,
   because the merge order may never produce the entry.

Each task splits its texts, counts single-token pre-tokens directly, and calls the tokenizer backend only for the
rest, once per distinct pre-token. No shuffle is required.
"""

import json
import os
import re
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillbook.llm.tasks import to_struct_array, map_text_column
from tillbook.llm.words import (
    WHITE_SPACE,
    between,
    build_byte_mask,
    segment_offsets,
    segment_sums,
    text_slices,
    utf8_bytes,
)
from tillbook.sources import files

TOKENIZER_SLICE_BYTES = 4 << 20
"""Larger slices benefit more from pre-token deduplication."""

_MEMO_BYTES = 32 << 20
_MERGE_BATCH_BYTES = 1 << 15
_SPACE_MARK = "▁"
# Serialized protobuf for `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model overrides that setting.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]*")
# Byte-level vocabularies map each byte that is not visible in Latin-1 to the next unused code point from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the local directory `TOKENIZER_DIR`."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def _find_adjacent_byte_pairs(strings: list[str]) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs that are adjacent in any of `strings`."""
    is_adjacent = np.zeros((256, 256), bool)
    for first, second in {
        pair for raw in map(str.encode, strings) for pair in zip(raw, raw[1:])
    }:
        is_adjacent[first, second] = True
    return is_adjacent


@dataclass
class _TokenizerBackend:
    """Base class for tokenizer library wrappers. Only the file content is serialized to the executors."""

    content: bytes

    def __getstate__(self) -> dict[str, bytes]:
        return {"content": self.content}


class _SentencePieceBackend(_TokenizerBackend):
    """Backend for `.model` files. Splitting requires byte fallback and a normalizer that only escapes spaces."""

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self.content + (_NO_LEADING_SPACE if self.can_cut else b"")
        )

    @cached_property
    def can_cut(self) -> bool:
        processor = SentencePieceProcessor(model_proto=self.content)
        probe = " A  ﬁ\té\n  "
        only_escapes_spaces = processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        return only_escapes_spaces and processor.is_byte(
            processor.piece_to_id("<0x00>")
        )

    def vocabulary(self) -> list[str]:
        model = self._processor
        regular_ids = [
            i
            for i in range(len(model))
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        ]
        return [model.id_to_piece(i).replace(_SPACE_MARK, " ") for i in regular_ids]

    def cuts(self) -> np.ndarray:
        """Return a mask of the byte pairs that are safe to split.

        Every merge produces a vocabulary piece, so characters that are never adjacent in a piece cannot be merged.
        """
        return ~_find_adjacent_byte_pairs(self.vocabulary()) & ~build_byte_mask(
            bytes(range(0x80, 0xC0))
        )

    def prepare(self, texts: pa.Array) -> pa.Array:
        if not self.can_cut:
            return texts
        prefixed = between(" ", pc.replace_substring(texts, _SPACE_MARK, " "), "")
        return pc.if_else(pc.equal(texts, ""), "", prefixed)

    def merge(self, pretokens: list[str]) -> list[list[int]]:
        return self._processor.encode(pretokens, num_threads=1)


class _HuggingFaceBackend(_TokenizerBackend):
    """Backend for `.json` files. Splitting requires a tokenizer that applies the ByteLevel regex to unmodified text."""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def can_cut(self) -> bool:
        spec = json.loads(self.content)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        added_tokens_safe = not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _PLAIN_WORD.fullmatch(token["content"])
            for token in spec["added_tokens"]
        )
        return (
            uses_byte_level_regex
            and added_tokens_safe
            and not (pre_tokenizer["add_prefix_space"] or spec["normalizer"])
        )

    def vocabulary(self) -> list[str]:
        return [
            self._tokenizer.decode([i], False)
            for i in range(self._tokenizer.get_vocab_size())
        ]

    def cuts(self) -> np.ndarray:
        """Return a mask of the byte pairs that are safe to split.

        A ByteLevel regex match never continues from non-whitespace into whitespace, or from a letter into punctuation.
        """
        may_end_space = build_byte_mask(
            bytes(
                chr(point).encode()[-1]
                for point in range(0x3001)
                if chr(point).isspace()
            )
        )
        before_space = np.outer(~may_end_space, build_byte_mask(WHITE_SPACE))
        after_word = np.outer(
            build_byte_mask(string.ascii_letters.encode()),
            build_byte_mask(string.punctuation.encode()),
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return (before_space | after_word) & ~_find_adjacent_byte_pairs(added_tokens)

    def prepare(self, texts: pa.Array) -> pa.Array:
        return texts

    def merge(self, pretokens: list[str]) -> list[list[int]]:
        """Encode pre-tokens. A plain word is a single regex match, so it skips pre-tokenization, which is much faster."""
        tokenize_word = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        return [
            (
                [
                    token.id
                    for token in tokenize_word(
                        pretoken.encode().decode("latin-1").translate(_BYTE_ALPHABET)
                    )
                ]
                if self.can_cut and _PLAIN_WORD.fullmatch(pretoken)
                else encode(pretoken, add_special_tokens=False).ids
            )
            for pretoken in pretokens
        ]


@dataclass(frozen=True)
class TokenizedBatch:
    """Dictionary-encoded pre-tokens for a batch of texts.

    `kinds` holds indices into the distinct pre-tokens. Text `t` spans `kinds[offsets[t]:offsets[t + 1]]`.
    """

    kinds: np.ndarray
    offsets: np.ndarray
    ids_of_kind: pa.ListArray
    kind_is_whole: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the token count of each text."""
        return segment_sums(
            self.ids_of_kind.value_lengths().to_numpy()[self.kinds],
            self.offsets,
            np.int64,
        )

    def whole_counts(self) -> np.ndarray:
        """Return the number of tokens per text that the single-token fast path resolved."""
        return segment_sums(self.kind_is_whole[self.kinds], self.offsets, np.int64)

    def ids(self) -> np.ndarray:
        """Return the concatenated token ids of all texts."""
        return self.ids_of_kind.take(self.kinds).flatten().to_numpy()


class ShortcutTokenizer:
    """Tokenizer that matches the backend's default output, without adding special tokens such as BOS or EOS.

    If no safe split points can be derived, the backend encodes whole texts, so results are still exact.
    """

    def __init__(self, content: bytes, sentencepiece: bool) -> None:
        self._library = (
            _SentencePieceBackend(content)
            if sentencepiece
            else _HuggingFaceBackend(content)
        )
        self._cuts = (
            self._library.cuts()
            if self._library.can_cut
            else np.zeros((256, 256), bool)
        ).ravel()
        vocab = pa.array(sorted(set(self._library.vocabulary())), pa.large_string())
        ids = self._merged(vocab)
        is_single_token = pc.equal(ids.value_lengths(), 1)
        self._known = vocab.filter(is_single_token)
        self._known_ids = ids.filter(is_single_token)
        self._whole = len(self._known)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "ShortcutTokenizer":
        """Load a SentencePiece `.model` or `tokenizers` `.json` file from any file system and precompute its lookups."""
        return cls(files.read_bytes(spark, path), path.endswith(".model"))

    @property
    def whole_tokens(self) -> list[str]:
        """The vocabulary entries verified to encode to exactly one token."""
        return self._known[: self._whole].to_pylist()

    def tokenize(self, texts: pa.Array) -> TokenizedBatch:
        """Tokenize non-null texts."""
        data, text_offsets = utf8_bytes(self._library.prepare(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pretokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = pretokens.dictionary_encode()
        return TokenizedBatch(
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
            *self._ids(encoded.dictionary),
        )

    def _ids(self, pretokens: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return token ids and a fast-path mask for distinct pre-tokens. Results are cached up to `_MEMO_BYTES`."""
        cache_to_batch = pc.index_in(self._known, pretokens).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(cache_to_batch >= 0)
        is_uncached = np.ones(len(pretokens), bool)
        is_fast_path = np.zeros(len(pretokens), bool)
        is_uncached[cache_to_batch[cache_hits]] = False
        is_fast_path[cache_to_batch[cache_hits[cache_hits < self._whole]]] = True

        uncached = pretokens.filter(is_uncached)
        uncached_ids = self._merged(uncached)
        positions = np.empty(len(pretokens), np.int64)
        positions[
            np.concatenate([cache_to_batch[cache_hits], np.flatnonzero(is_uncached)])
        ] = np.arange(len(pretokens))
        ids = pa.concat_arrays([self._known_ids.take(cache_hits), uncached_ids]).take(
            positions
        )
        if (
            self._known.nbytes
            + self._known_ids.nbytes
            + uncached.nbytes
            + uncached_ids.nbytes
            <= _MEMO_BYTES
        ):
            self._known = pa.concat_arrays([self._known, uncached])
            self._known_ids = pa.concat_arrays([self._known_ids, uncached_ids])
        return ids, is_fast_path

    def _merged(self, pretokens: pa.Array) -> pa.ListArray:
        batches = [pa.array([], pa.list_(pa.int32()))]
        for batch_slice in text_slices(pretokens, _MERGE_BATCH_BYTES):
            ids = self._library.merge(pretokens[batch_slice].to_pylist())
            offsets = segment_offsets(np.fromiter(map(len, ids), np.int64)).astype(
                np.int32
            )
            batches.append(
                pa.ListArray.from_arrays(
                    offsets, np.fromiter(chain.from_iterable(ids), np.int32)
                )
            )
        return pa.concat_arrays(batches)


def count_tokens(docs: DataFrame, tokenizer: ShortcutTokenizer) -> DataFrame:
    """Return `(doc_id, n_bytes, n_tokens, n_whole_tokens)` for each `(doc_id, text)` row.

    `n_whole_tokens` counts the tokens resolved by the fast path. Texts are never truncated, and a null text is
    treated as empty. Duplicate rows and null ids are counted like any other row.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch(texts: pa.Array) -> pa.Array:
        tokens = broadcast_tokenizer.value.tokenize(texts)
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        return to_struct_array(
            n_bytes=n_bytes,
            n_tokens=tokens.counts(),
            n_whole_tokens=tokens.whole_counts(),
        )

    counts = map_text_column(
        count_batch,
        "n_bytes long, n_tokens long, n_whole_tokens long",
        "text",
        TOKENIZER_SLICE_BYTES,
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
