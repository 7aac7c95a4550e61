"""Encode and decode text using a byte-level BPE vocabulary with an end-of-word suffix.

The vocabulary is a `tokenizers` JSON file, and the token ids match that library's output. This kind of
vocabulary discards whitespace, so text is encoded word by word: the words in each batch of a partition are
deduplicated, and `pair_merging` applies the merges to all of them at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from homeground.kernels.arrays import offsets
from homeground.llm.batches import (
    pieces,
    row_bytes,
    unpack_binary,
    with_computed_columns,
)
from homeground.llm.pair_merging import MergeTable, merge_pairs
from homeground.llm.words import TokenizedTexts

BYTES_PER_INDEX = 8 << 20
MAX_FILE_BYTES = 64 << 20

# The normalizer and pre-tokenizer settings that the tokenizer file must specify.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PRE_TOKEN_OR_NEWLINE_PATTERN = regex.compile(rf"{_PRE_TOKEN_PATTERN}|\n")
_NON_LATIN_PATTERN = r"[^\x00-\x{17F}]"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES}
_CHAR_TO_BYTE |= {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


class Vocabulary:
    """The tokens, merges and special tokens of a tokenizer file."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        self._preparation = config | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        if (
            (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
            or not model.get("end_of_word_suffix")
        ):
            raise ValueError(
                "Expected a lower-casing, byte-level BPE vocabulary with word ends"
            )
        token_to_id = model["vocab"]
        self.word_end = model["end_of_word_suffix"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ]
        )
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._inner = np.array([token_to_id[char] for char in alphabet], np.int32)
        self._final = np.array(
            [token_to_id[char + self.word_end] for char in alphabet], np.int32
        )
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )

    @classmethod
    def read(cls, path: Path) -> Vocabulary:
        """Load a local tokenizer file, enforcing a size limit because the vocabulary is broadcast later."""
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
        return cls(json.loads(path.read_bytes()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        word_counts, dict_encoded = [], []
        for chunk in pieces(row_bytes(texts)):
            words = TokenizedTexts.of(texts[chunk])
            word_counts.append(words.counts)
            dict_encoded.append(words.strings().dictionary_encode())
        dict_encoded = (
            pa.chunked_array(dict_encoded).unify_dictionaries().combine_chunks()
        )
        return _take_and_concat_lists(
            self._encode_words(dict_encoded.dictionary.view(pa.string())),
            dict_encoded.indices,
            np.concatenate(word_counts),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        pre_tokens = pa.concat_arrays(
            [
                self._split(words[chunk])
                for chunk in [slice(0), *pieces(row_bytes(words))]
            ]
        )
        special_tokens = pa.array(list(self._special), pa.string())
        dict_encoded = pa.concat_arrays(
            [special_tokens, pre_tokens.flatten()]
        ).dictionary_encode()
        data, bounds = unpack_binary(
            dict_encoded.dictionary[len(special_tokens) :], np.uint8
        )
        symbols = self._inner[data]
        symbols[bounds[1:] - 1] = self._final[data[bounds[1:] - 1]]
        ids, bounds = merge_pairs(symbols, bounds, self._merges)
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        ids = pa.concat_arrays([special_ids, pa.ListArray.from_arrays(bounds, ids)])
        return _take_and_concat_lists(
            ids,
            dict_encoded.indices[len(special_tokens) :],
            pre_tokens.value_lengths().to_numpy(),
        )

    def _split(self, words: pa.Array) -> pa.Array:
        """Split each word into normalised pre-tokens, which are merged independently. Special tokens stay intact."""
        needs_fallback = pc.match_substring_regex(
            words,
            "|".join(
                [_NON_LATIN_PATTERN, *(rf"\Q{token}\E" for token in self._special)]
            ),
        )
        needs_fallback = needs_fallback.to_numpy(zero_copy_only=False)
        latin_text = "\n".join(
            [*words.filter(~needs_fallback).to_numpy(zero_copy_only=False), ""]
        )
        matches = pa.array(
            _PRE_TOKEN_OR_NEWLINE_PATTERN.findall(latin_text.lower()), pa.string()
        )
        is_newline = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        latin_tokens = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(~is_newline)[is_newline]),
            matches.filter(~is_newline),
        )
        fallback_tokens = [
            list(self._split_any_script(word))
            for word in words.filter(needs_fallback).to_pylist()
        ]
        indices = (
            np.where(
                needs_fallback,
                len(latin_tokens) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            )
            - 1
        )
        return pa.concat_arrays(
            [latin_tokens, pa.array(fallback_tokens, latin_tokens.type)]
        ).take(indices)

    def _split_any_script(self, word: str) -> Iterator[str]:
        """Split a word into pre-tokens with `tokenizers` itself, since Unicode versions differ outside Latin."""
        for part in self._special_pattern.split(word):
            if part in self._special:
                yield part
                continue
            for pre_token, _ in self._library.pre_tokenizer.pre_tokenize_str(
                self._library.normalizer.normalize_str(part)
            ):
                yield bytes(map(_CHAR_TO_BYTE.get, pre_token)).decode()

    @cached_property
    def _special_pattern(self) -> regex.Pattern:
        return regex.compile(
            f"({'|'.join(map(regex.escape, sorted(self._special, key=len, reverse=True))) or '(?!)'})"
        )

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(json.dumps(self._preparation))

    def decode(self, ids: pa.Array, as_text: bool = False) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where(
                (flat_ids < 0) | (flat_ids >= len(self._tokens)),
                len(self._tokens) - 1,
                flat_ids,
            )
        )
        bounds = offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            bounds = offsets(tokens.is_valid().to_numpy(False))[bounds]
            tokens = tokens.drop_null()
        joined = pc.binary_join(pa.ListArray.from_arrays(bounds, tokens), " ")
        return (
            pa.array(map(self._readable, joined.to_pylist()), pa.string())
            if as_text
            else joined
        )

    def _readable(self, tokens: str) -> str:
        words = tokens.replace(" ", "").removesuffix(self.word_end).split(self.word_end)
        return " ".join(
            bytes(map(_CHAR_TO_BYTE.get, word)).decode(errors="replace")
            for word in words
        )


def _take_and_concat_lists(
    lists: pa.Array, indices: pa.Array, group_sizes: np.ndarray
) -> pa.Array:
    """Take the lists at `indices` and concatenate them in consecutive groups of `group_sizes`."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(
        selected.offsets.take(offsets(group_sizes)), selected.values
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep_text: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Encode `text` as `ids`, without truncation, padding or added special tokens. Requires no shuffle.

    With `round_trip`, also add `decoded` in the same Python worker, which uses less memory than calling
    `decode` afterwards. Null, empty or blank text produces no ids, and special tokens in the text map to
    their ids. Duplicate rows and other columns are preserved; columns named like the outputs are replaced.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_texts(texts: pa.Array) -> Iterator[pa.Array]:
        yield (ids := broadcast_vocab.value.encode(texts))
        if round_trip:
            yield pa.concat_arrays(
                [
                    broadcast_vocab.value.decode(ids[chunk])
                    for chunk in pieces(row_bytes(ids))
                ]
            )

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    drop_cols = () if keep_text else ["text"]
    return with_computed_columns(
        docs, ["text"], encode_texts, schema, drop_cols, BYTES_PER_INDEX
    )


def decode(df: DataFrame, vocabulary: Vocabulary, as_text: bool = False) -> DataFrame:
    """Add `decoded`: the tokens of `ids` joined by spaces, as the `tokenizers` library does without a decoder.

    With `as_text`, decode to normalised text instead, with spaces at word boundaries. Null and unknown ids
    are skipped, and a null list decodes to an empty string.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_ids(ids: pa.Array) -> tuple:
        return (broadcast_vocab.value.decode(ids, as_text),)

    return with_computed_columns(df, ["ids"], decode_ids, "decoded string")
