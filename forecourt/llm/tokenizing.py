"""Encode texts with the ``tokenizers`` library, caching the token ids of frequent words.

A byte-level BPE tokenizer pre-tokenizes with a fixed regex and encodes each piece independently. A text can thus be
split wherever that regex is sure to split, and the ids cached per piece. Other tokenizers receive whole texts.
"""

from __future__ import annotations

import json
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from forecourt.llm.arrays import hash_uint64
from forecourt.llm.texts import TextBatch, to_list_array

_NOWHERE, _BETWEEN, _BEFORE = range(3)
# The UTF-8 encoding of every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Matches pieces that the pre-tokenizer regex would not split further.
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
_WORDS_PER_CALL = 32
# Byte-level vocabularies map bytes that are unprintable in Latin-1 to characters starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = np.arange(256, dtype="<u2")
_BYTE_ALPHABET[_UNPRINTABLE_BYTES] = 0x100 + np.arange(len(_UNPRINTABLE_BYTES))
_ZERO_BYTE = chr(0x100)

# At most about 170 MB per worker. Frequent pieces appear early, so a full cache stops inserting and never evicts.
_MAX_CACHED_PIECES = 2_000_000
_MAX_CACHED_IDS = 16_000_000
_SLOT_BITS = 23
_KEY_BYTES = 32
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view(np.uint64)


class Encoder:
    """Caching encoder that matches tokenizing each whole text without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits = _build_safe_split_table(config)
        self._separator = (
            _find_unmergeable_id(config["model"]) if self._splits.any() else None
        )
        self._memory = _TokenCache()

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        splits = self._splits.ravel().take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = splits == _BETWEEN
        is_boundary[:-2] |= splits == _BEFORE
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = texts.cut_at(boundaries).dictionary_encode()

        keys = _keys(TextBatch.of(pieces.dictionary))
        is_hit, cached_ids = self._memory.recall(keys)
        misses = np.flatnonzero(~is_hit)
        order, new_ids = self._ask_tokenizer(
            pieces.dictionary.take(misses).cast(pa.large_string())
        )
        self._memory.add(keys[misses[order]], new_ids)

        positions = np.empty(len(is_hit), np.int32)
        positions[np.append(np.flatnonzero(is_hit), misses[order])] = np.arange(
            len(is_hit)
        )
        encoded = pa.concat_arrays([cached_ids, new_ids]).take(
            positions.take(pieces.indices)
        )
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
        )

    def _ask_tokenizer(self, pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Tokenize ``pieces``, returning a permutation of their indices and their token ids in that order."""
        is_word = pc.match_substring_regex(pieces, _LATIN_WORD_PATTERN).to_numpy(
            False
        ) & (self._separator is not None)
        id_arrays = [
            _encode_to_ids(self._tokenizer, pieces.filter(~is_word).to_pylist())
        ]
        if is_word.any():
            id_arrays.append(self._merge_words(TextBatch.of(pieces.filter(is_word))))
        return np.argsort(is_word, kind="stable"), pa.concat_arrays(id_arrays)

    def _merge_words(self, words: TextBatch) -> pa.Array:
        """Run BPE on batches of words separated by an unmergeable byte, skipping the expensive pre-tokenizer regex."""
        joined = (
            _BYTE_ALPHABET.take(np.insert(words.data, words.offsets[1:], 0))
            .tobytes()
            .decode("utf-16-le")
        )
        boundaries = (words.offsets + np.arange(len(words) + 1))[
            ::_WORDS_PER_CALL
        ].tolist()
        token_batches = map(
            self._tokenizer.model.tokenize,
            (joined[start:stop] for start, stop in pairwise([*boundaries, None])),
        )
        ids = np.array(
            [token.id for tokens in token_batches for token in tokens], np.int32
        )
        word_ends = np.flatnonzero(ids == self._separator)
        return to_list_array(
            np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        )


class _TokenCache:
    """Direct-mapped cache of token ids for short pieces, backed by flat arrays. Entries are never evicted."""

    def __init__(self) -> None:
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys = np.zeros((_MAX_CACHED_PIECES, _KEY_BYTES // 8), np.uint64)
        self._offsets = np.zeros(_MAX_CACHED_PIECES + 1, np.int32)
        self._ids = np.zeros(_MAX_CACHED_IDS, np.int32)
        # Entry 0 is an empty sentinel that all free slots point to.
        self._size = 1

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Look up ``keys``, returning a mask of cache hits and the token ids of those hits."""
        entries = self._slots.take(_hash_to_slots(keys))
        is_hit = (self._keys.take(entries, axis=0) == keys).all(axis=1)
        buffers = [None, pa.py_buffer(self._offsets)]
        id_lists = pa.Array.from_buffers(
            pa.list_(pa.int32()), self._size, buffers, children=[pa.array(self._ids)]
        )
        return is_hit, id_lists.take(entries[is_hit])

    def add(self, keys: np.ndarray, id_lists: pa.Array) -> None:
        slots = _hash_to_slots(keys)
        is_cacheable = (self._slots.take(slots) == 0) & (
            keys.view(np.uint8)[:, -1] < _KEY_BYTES
        )
        id_lists = id_lists.filter(is_cacheable)
        write_offset = self._offsets[self._size]
        ids = id_lists.flatten().to_numpy()
        new_size = self._size + len(id_lists)
        if (
            new_size <= _MAX_CACHED_PIECES
            and write_offset + len(ids) <= _MAX_CACHED_IDS
        ):
            self._slots[slots[is_cacheable]] = np.arange(self._size, new_size)
            self._keys[self._size : new_size] = keys[is_cacheable]
            self._offsets[self._size : new_size + 1] = (
                write_offset + id_lists.offsets.to_numpy()
            )
            self._ids[write_offset : write_offset + len(ids)] = ids
            self._size = new_size


def _encode_to_ids(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _keys(pieces: TextBatch) -> np.ndarray:
    """Build a cache key per piece: its padded bytes, then its length. Oversized pieces get length ``_KEY_BYTES``."""
    lengths = np.minimum(np.diff(pieces.offsets), _KEY_BYTES)
    windows = sliding_window_view(np.pad(pieces.data, (0, _KEY_BYTES)), _KEY_BYTES)[
        pieces.offsets[:-1]
    ]
    keys = windows.view(np.uint64) & _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for chunk in keys.T:
        hashes = hash_uint64(hashes + chunk)
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)


def _find_unmergeable_id(model: dict) -> int | None:
    """Return the zero byte's token id if the model is plain BPE and no longer token contains that byte, else None."""
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
        return None
    return (
        model["vocab"].get(_ZERO_BYTE)
        if sum(_ZERO_BYTE in token for token in model["vocab"]) == 1
        else None
    )


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table, indexed by byte pair, of where a text can be split without changing its token ids."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    splits = np.zeros((256, 256), np.uint8)
    if (
        definition.get("normalizer")
        or definition["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in added_tokens
        )
        or any(token["content"].isalpha() for token in added_tokens)
    ):
        return splits

    codes = np.arange(256)
    is_visible = (codes > 0x20) & (codes < 0x7F)
    is_letter = ((codes | 0x20) >= ord("a")) & ((codes | 0x20) <= ord("z"))
    # A space attaches to the following visible character, unless that character could start an added token.
    splits[ord(" "), is_visible | (codes > 0xC0)] = _BEFORE
    splits[
        ord(" "),
        [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ],
    ] = _NOWHERE
    # Whitespace never attaches to a preceding visible character, and a run of letters ends at any non-letter.
    splits[np.ix_(is_visible, list(b" \t\n\r"))] = _BETWEEN
    splits[np.ix_(is_letter, is_visible & ~is_letter)] = _BETWEEN
    for token in added_tokens:
        for first, second in pairwise(token["content"].encode()):
            splits[first, second] = _NOWHERE
    return splits
