"""Hierarchical packing of documents into training sequences of multiple context lengths.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Each task packs its own partition, one
bounded pool at a time, so every text is tokenized once and tokens never go through a shuffle.
"""

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.llm.arrays import lengths_to_bounds, bounds_to_row_indices, to_binary
from wordfall.llm.text_blocks import iter_text_blocks
from wordfall.llm.tokenizing import BlockTokenizer

POOL_TOKENS = 2_000_000

PIECE = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint"
SEQUENCE = (
    "sequence_id bigint, context int, step_id bigint, attention_cost bigint, ids binary, "
    f"pieces array<struct<{PIECE}>>"
)

_LENGTH = attrgetter("length")


class Piece(NamedTuple):
    """A span of `length` tokens at offset `start` in the document with pool index `doc`."""

    length: int
    doc: int
    start: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = Piece(self.length - length, self.doc, self.start + length)
        return self._replace(length=length), remainder


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    contexts: Sequence[int] = (256, 512, 1024),
    sequences_per_step: int = 8,
    end_id: int = 0,
) -> DataFrame:
    """Pack `docs` (doc_id, text) into `SEQUENCE` rows, with each token in exactly one sequence.

    Each document is tokenized and terminated with `end_id`. It is split into full windows of the
    longest context, and the remainder is assigned to the shortest context tier that fits it. Tiers
    are processed longest first using best-fit bin packing, and gaps are filled with whole pieces
    from shorter tiers. The least-filled windows are then split to fill any remaining gaps, so at
    most one window per pool needs padding.

    To avoid stragglers, the sequences in a training step share a context length and have similar
    attention costs (the sum of squared piece lengths). Each step holds as many tokens as
    `sequences_per_step` windows of the longest context, except for the last step of each tier in a
    pool. `ids` are little-endian unsigned 32-bit integers. Sequence and step ids are unique but not
    consecutive.

    `tokenizer_file` is read on the driver, by default from `$TOKENIZER_DIR`. Null or empty text
    produces only `end_id`. Every row is packed, including rows with null or duplicate ids. Ties are
    broken by id and text, so a retried task produces identical sequences. Other columns are
    ignored, and empty input returns no rows.
    """
    tiers = sorted(set(contexts), reverse=True)
    if not tiers or tiers[-1] < 1 or sequences_per_step < 1:
        raise ValueError("Contexts and the sequences per step must be positive")
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    pool_tokens = POOL_TOKENS

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        for pool in _iter_token_pools(
            batches, BlockTokenizer(tokenizer_json), end_id, pool_tokens
        ):
            doc_ids, ids, lengths = pool
            for context, windows in plan_windows(lengths.tolist(), tiers):
                step_size = sequences_per_step * tiers[0] // context
                yield _build_sequence_batch(
                    doc_ids, ids, lengths, context, windows, step_size, next_id
                )
                next_id += len(windows)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, SEQUENCE
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with `ids` sliced to that piece."""
    pieces = sequences.select(
        "sequence_id", "context", "step_id", "ids", F.inline("pieces")
    )
    first_byte = 4 * F.col("offset") + 1
    n_bytes = 4 * F.col("length")
    return pieces.withColumn(
        "ids", F.substring("ids", first_byte.cast("int"), n_bytes.cast("int"))
    )


def plan_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Yield (context, windows) for each non-empty tier. `tiers` must be in descending order."""
    pending = [Piece(length, doc, 0) for doc, length in enumerate(lengths)]
    for context, next_context in zip(tiers, [*tiers[1:], 0], strict=True):
        pieces = sorted(
            Piece(min(context, piece.length - offset), piece.doc, piece.start + offset)
            for piece in pending
            for offset in range(0, piece.length, context)
        )
        n_short = bisect_right(pieces, next_context, key=_LENGTH)
        windows, pending = (
            _pack_best_fit(reversed(pieces[n_short:]), context),
            pieces[:n_short],
        )
        _fill_gaps(windows, context, pending)
        remainder = _compact_windows(windows, context)
        if next_context:
            pending += remainder
        elif remainder:
            windows.append(remainder)
        if windows:
            yield context, windows


def _pack_best_fit(pieces_desc: Iterable[Piece], context: int) -> list[list[Piece]]:
    """Pack each piece into the window with the smallest gap that fits, or open a new window."""
    windows, gaps = [], []
    for piece in pieces_desc:
        best_fit = bisect_left(gaps, (piece.length, 0))
        gap, window_idx = (
            gaps.pop(best_fit) if best_fit < len(gaps) else (context, len(windows))
        )
        if window_idx == len(windows):
            windows.append([])
        windows[window_idx].append(piece)
        if gap > piece.length:
            insort(gaps, (gap - piece.length, window_idx))
    return windows


def _fill_gaps(
    windows: list[list[Piece]], context: int, pieces_asc: list[Piece]
) -> None:
    """Move the longest pieces that fit from `pieces_asc` (sorted by length) into each window."""
    for window in windows:
        gap = context - _count_tokens(window)
        while n_fitting := bisect_right(pieces_asc, gap, key=_LENGTH):
            window.append(pieces_asc.pop(n_fitting - 1))
            gap -= window[-1].length


def _compact_windows(windows: list[list[Piece]], context: int) -> list[Piece]:
    """Split the least-filled windows to fill the others in place, leaving only full windows.

    Returns the remaining pieces, which total less than one window.
    """
    windows.sort(key=_count_tokens, reverse=True)
    remainder, n_full = [], 0
    while n_full < len(windows):
        gap = context - _count_tokens(windows[n_full])
        if not gap:
            n_full += 1
        elif not remainder:
            remainder = windows.pop()
        elif remainder[-1].length <= gap:
            windows[n_full].append(remainder.pop())
        else:
            head, remainder[-1] = remainder[-1].cut(gap)
            windows[n_full].append(head)
    return remainder


def _count_tokens(window: list[Piece]) -> int:
    return sum(map(_LENGTH, window))


def _attention_cost(window: list[Piece]) -> int:
    return sum(piece.length**2 for piece in window)


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch],
    tokenizer: BlockTokenizer,
    end_id: int,
    pool_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (document ids, token ids, token counts) in pools of about `pool_tokens` tokens."""

    def flush_pool(parts: list) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, ids, lengths = zip(*parts, strict=True)
        parts.clear()
        return pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)

    pool = []
    for rows, block in iter_text_blocks(batches):
        ids, bounds = tokenizer.encode(block)
        pool.append(
            (rows["doc_id"], np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1)
        )
        if sum(len(part[1]) for part in pool) >= pool_tokens:
            yield flush_pool(pool)
    if pool:
        yield flush_pool(pool)


def _build_sequence_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_tokens: np.ndarray,
    context: int,
    windows: list[list[Piece]],
    step_size: int,
    first_id: int,
) -> pa.RecordBatch:
    """Build a record batch from one tier's windows, grouped into steps by attention cost."""
    windows = sorted(windows, key=_attention_cost, reverse=True)
    length, doc_idx, start = np.array(
        [piece for window in windows for piece in window]
    ).T
    piece_bounds = lengths_to_bounds([len(window) for window in windows])
    token_bounds = lengths_to_bounds(length)
    offset = (
        token_bounds[:-1]
        - token_bounds[piece_bounds][bounds_to_row_indices(piece_bounds)]
    )
    pieces = pa.StructArray.from_arrays(
        [doc_ids.take(doc_idx), start, length, doc_tokens[doc_idx], offset],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    src_start = lengths_to_bounds(doc_tokens)[doc_idx] + start
    packed_ids = np.concatenate(
        [ids[span] for span in map(slice, src_start, src_start + length)]
    )
    window_idx = np.arange(len(windows))
    return pa.record_batch(
        {
            "sequence_id": first_id + window_idx,
            "context": np.full(len(windows), context, np.int32),
            "step_id": first_id + window_idx // step_size * step_size,
            "attention_cost": [_attention_cost(window) for window in windows],
            "ids": to_binary(packed_ids, token_bounds[piece_bounds]),
            "pieces": pa.ListArray.from_arrays(piece_bounds, pieces),
        }
    )
