"""Encode whole texts as token ids, using a vocabulary file from the `tokenizers` library."""

import json
import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wordfall.llm.arrays import lengths_to_bounds, from_binary, to_binary
from wordfall.llm.text_blocks import SYMBOL, TextBlock, is_in_byte_set

# Ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

REMEMBERED_BYTES = 8 << 20
_WORDS_PER_CALL = 2_000


class BlockTokenizer:
    """Produces exactly the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level BPE never merges across word boundaries. For such a vocabulary, texts are
    split into words and each distinct word is encoded once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = self._known_ids = pa.array([], pa.binary())
        self._token_bytes = _token_lengths(json.loads(tokenizer_json))

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's token ids and their per-text bounds. Texts must be valid UTF-8."""
        is_word_start = np.zeros(block.bounds[-1] + 1, bool)
        if self._token_bytes is not None:
            is_word_start[1:] = _is_word_end(block)[: len(is_word_start) - 1]
        is_word_start[block.bounds] = is_word_start[block.bounds[:-1] + 1] = True
        word_bounds = np.flatnonzero(is_word_start)
        words = to_binary(block.data, word_bounds).dictionary_encode()
        # Drop the separator space before each text, which was split off as its own word.
        separators = np.searchsorted(word_bounds, block.bounds)
        word_indices = np.delete(words.indices.to_numpy(), separators[:-1])
        ids, bounds = from_binary(
            self._ids_of(words.dictionary).take(word_indices), ID_TYPE
        )
        return ids, bounds[separators - np.arange(len(separators))]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct words, caching them up to `REMEMBERED_BYTES`."""
        cache_matches = pc.index_in(self._known_words, words)
        indices = np.full(len(words), -1)
        indices[cache_matches.drop_null()] = np.flatnonzero(cache_matches.is_valid())
        uncached = words.filter(indices < 0)
        indices[indices < 0] = len(cache_matches) + np.arange(len(uncached))
        batches = (
            uncached[i : i + _WORDS_PER_CALL]
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._known_ids, *map(self._encode, batches)])
        if ids.nbytes <= REMEMBERED_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached]),
                ids,
            )
        return ids.take(indices)

    def _encode(self, words: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        if self._token_bytes is None:
            encodings = (encode([word.decode()])[0] for word in words.to_pylist())
            return pa.array(
                [np.array(e.ids, ID_TYPE).tobytes() for e in encodings], pa.binary()
            )
        # Concatenate adjacent words wherever the pre-tokenizer is guaranteed to split them again.
        data, bounds = from_binary(words, "u1")
        last_bytes = data[bounds[1:-1] - 1]
        next_bytes = data[bounds[1:-1]]
        mergeable = np.flatnonzero(
            (last_bytes > ord(" ")) & (last_bytes < 0x7F) & (next_bytes == ord(" "))
        )
        segments = (
            to_binary(data, np.delete(bounds, mergeable + 1))
            .cast(pa.string())
            .to_pylist()
        )
        ids = np.array(encode([segments], is_pretokenized=True)[0].ids, ID_TYPE)
        return to_binary(
            ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)
        )


def _is_word_end(block: TextBlock) -> np.ndarray:
    """Return a mask of the bytes after which the byte-level pre-tokenizer always splits."""
    char_classes, _ = block.characters()
    next_bytes = block.data[1:]
    before_space = (char_classes[:-1] >= SYMBOL) & is_in_byte_set(next_bytes, b" \n")
    after_letter = is_in_byte_set(block.data[:-1], string.ascii_letters.encode())
    return before_space | after_letter & is_in_byte_set(next_bytes, b".,;:!?")


def _token_lengths(config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if texts cannot safely be split into words."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(set(token["content"]) & set(" \n.,;:!?") for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
