"""Pack whole texts into byte arrays of a few megabytes, so that tasks never loop over words."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wordfall.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    from_binary,
    mix64,
    concat_ranges,
)

BLOCK_BYTES = 2 << 20

# Character classes. Values >= DIGIT are word characters, and values >= LOWER are letters.
SPACE, CONTROL, SYMBOL, PUNCTUATION, DIGIT, LOWER, UPPER = range(7)

# ASCII punctuation used in ordinary prose. Other ASCII punctuation is classified as SYMBOL.
_PROSE_MARKS = ".,;:!?'\"()-"

# Per-row overhead counted toward the block size, which keeps row indices within 16 bits.
_ROW_BYTES = 128
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges of a block in ascending order. The spans of text i start at `bounds[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBlock:
    """Concatenated texts, with nulls treated as empty strings.

    `data[bounds[i]:bounds[i + 1]]` holds a space followed by text i.
    """

    def __init__(self, texts: pa.Array):
        prefixed = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()).fill_null(b""), b" "
        )
        data, self.bounds = from_binary(prefixed, "u1")
        self.data = np.append(data, np.full(8, ord(" "), np.uint8))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `mask`, which must be false for spaces."""
        edges = np.flatnonzero(mask[1:] != mask[:-1])
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the character class of each byte, and the lowercased bytes.

        Combining marks and caseless letters are classified as LOWER, and invalid UTF-8 as CONTROL.
        The few uppercase letters whose lowercase form has a different UTF-8 length are unchanged.
        """
        ascii_classes = bytes(_classify_character(chr(code)) for code in range(128))
        char_classes = translate(self.data, ascii_classes + bytes([CONTROL]) * 128)
        lowered = np.frombuffer(bytearray(self.data).lower(), np.uint8)

        lead_indices = np.flatnonzero(self.data >= 0xC0)
        widths = (
            2 + (self.data[lead_indices] >= 0xE0) + (self.data[lead_indices] >= 0xF0)
        )
        inverse, unique_chars = pd.factorize(
            _sliding_uint64_view(self.data)[lead_indices] & _LOW_BYTES[widths]
        )
        char_info = np.array(
            [_get_character_info(code) for code in unique_chars.tolist()], np.int64
        )
        width, char_class, lower = char_info.reshape(-1, 3)[inverse].T
        for offset in range(4):
            in_char = width > offset
            char_classes[lead_indices[in_char] + offset] = char_class[in_char]
            lowered[lead_indices[in_char] + offset] = (
                lower[in_char] >> 8 * offset & 0xFF
            )
        return char_classes, lowered


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Yield batch slices of about `BLOCK_BYTES`, each with a `TextBlock` of its `text` column."""
    for batch in batches:
        for row_slice in _block_slices(batch["text"]):
            yield batch[row_slice], TextBlock(batch["text"][row_slice])
            # Arrow's memory pool would otherwise retain freed buffers, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()


def map_text_blocks(
    texts: pa.Array, func: Callable[[TextBlock], np.ndarray]
) -> np.ndarray:
    """Apply `func` to each block of `texts` and concatenate the results."""
    blocks = iter_text_blocks([pa.record_batch({"text": texts})])
    return np.concatenate([func(block) for _, block in blocks])


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def is_in_byte_set(data: np.ndarray, wanted: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that appear in `wanted`."""
    return translate(data, bytes(code in wanted for code in range(256))).view(bool)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a signed 64-bit hash over the full contents of each byte range in a block."""
    chunks = _sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix64(chunks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * concat_ranges(np.ones_like(long_spans), n_tail_chunks)
    tail_chunks = (
        chunks[starts[span_indices] + offsets]
        & _LOW_BYTES[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    tail_hashes = mix64(mix64(tail_chunks) + offsets.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_bounds(n_tail_chunks)[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64).view(np.int64)


def _block_slices(texts: pa.Array) -> list[slice]:
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    # Split evenly so that a batch just over the block size leaves no tiny trailing block.
    n_blocks = max(round(sizes.sum() / BLOCK_BYTES), 1)
    starts = lengths_to_bounds(sizes)
    splits = np.flatnonzero(np.diff(starts[:-1] * n_blocks // max(starts[-1], 1))) + 1
    return [slice(*bounds) for bounds in pairwise([0, *splits.tolist(), len(texts)])]


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is bytes i to i + 7 read as a little-endian integer."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _get_character_info(code: int) -> tuple[int, int, int]:
    """Return the byte length, class and lowercase form of the UTF-8 character packed in `code`."""
    encoded = code.to_bytes(4, "little").rstrip(b"\0")
    character = encoded.decode(errors="ignore")
    if character.encode() != encoded:
        return 0, CONTROL, code
    lower = character.lower().encode()
    lower_code = int.from_bytes(lower, "little") if len(lower) == len(encoded) else code
    return len(encoded), _classify_character(character), lower_code


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category in ("Lu", "Lt"):
        return UPPER
    if category[0] == "P":
        return (
            SYMBOL
            if character.isascii() and character not in _PROSE_MARKS
            else PUNCTUATION
        )
    return {"L": LOWER, "M": LOWER, "N": DIGIT, "S": SYMBOL}.get(category[0], CONTROL)
