"""Word classes for a class-based language model, learned by exchange clustering.

An exchange moves a word to the class that maximizes the likelihood of the class bigram model
(Kneser and Ney, 1993). The most frequent (core) words dominate the classes, so they are reassigned
sequentially until convergence. The remaining words carry little weight, so they are reassigned in
parallel across the cluster, based on their neighbours' current classes. The two phases alternate,
recounting class bigrams each iteration, until the likelihood converges. All counts cover the whole
corpus.

Words are identified by 64-bit hashes, and during clustering by their frequency `rank`. The `END`
token has rank 0, and all words too rare to cluster share the last rank.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.llm.arrays import from_binary, group_by_key, to_binary
from wordfall.llm.text_blocks import (
    TextBlock,
    hash_spans,
    iter_text_blocks,
    is_in_byte_set,
)
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.ranking import with_row_numbers

# End-of-text token. It also serves as the left context of each text's first word.
END = 0

# END has its own class. Words too rare to cluster share a class with out-of-vocabulary words.
END_CLASS, RARE_CLASS, FIRST_WORD_CLASS = range(3)

WORDS_PER_BUCKET = 20_000
_MAX_SWEEPS = 20

# Number of most frequent words ranked by broadcast lookup (8 bytes each). The rest require joins.
BROADCAST_RANKS = 2_000_000

# Convergence threshold: the minimum relative reduction in perplexity per iteration.
_TOLERANCE = 1e-3

# Gains are approximated for words with at most this fraction of the smallest class's token count.
_LIGHT_SHARE = 0.1

_LINKS_PER_BUCKET = 1_000_000
_BUCKETS_PER_TASK = 8
_WORDS_PER_ROW = 256
_LINKS = "bucket bigint, size bigint, links binary"

# A task buffers this many bigrams per bucket, up to a total cap, before emitting a row per bucket.
_BIGRAMS_PER_ROW, _MOST_GATHERED = 1000, 1_000_000


def tokenize_block(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's token hashes and per-text offsets. Splits on ASCII whitespace, lowercases
    A-Z and appends `END` to each text."""
    starts, ends, offsets = block.runs(~is_in_byte_set(block.data, b" \t\n\v\f\r"))
    words = hash_spans(
        np.frombuffer(bytearray(block.data).lower(), np.uint8), starts, ends
    )
    return np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))


def learn_word_classes(
    docs: DataFrame, n_classes: int = 64, n_core_words: int = 1000, min_count: int = 5
) -> DataFrame:
    """Return one materialized row (word, n, word_class) per distinct token in `docs` (text).

    The `n_core_words` most frequent words are reassigned sequentially. Words with fewer than
    `min_count` occurrences have too little context to cluster and are assigned `RARE_CLASS`.
    """
    if not FIRST_WORD_CLASS < n_classes <= 256:
        raise ValueError("The number of classes must be from 3 to 256")
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word bigint, n bigint")
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    is_eligible = (F.col("n") >= min_count) & (F.col("word") != END)
    ranked = with_row_numbers(counts.where(is_eligible), [F.desc("n"), "word"], "rank")
    core_words = ranked.where(F.col("rank") <= n_core_words).toArrow().sort_by("rank")
    non_core_words = ranked.where(F.col("rank") > n_core_words)
    n_non_core, n_occurrences = non_core_words.agg(F.count("*"), F.sum("n")).first()

    core_index = pd.Index([END, *core_words["word"].to_pylist()])
    bigrams = _count_core_bigrams(texts, core_index)
    initial_classes = FIRST_WORD_CLASS + np.arange(len(core_words)) % (
        n_classes - FIRST_WORD_CLASS
    )
    classes = run_exchange_clustering(
        bigrams, np.concatenate([[END_CLASS], initial_classes, [RARE_CLASS]]), n_classes
    )
    classes = np.pad(
        classes.astype(np.uint8), (0, n_non_core), constant_values=RARE_CLASS
    )
    if n_non_core:
        min_buckets = max(
            n_non_core / WORDS_PER_BUCKET, 2 * n_occurrences / _LINKS_PER_BUCKET
        )
        n_buckets = max(math.ceil(min_buckets), _get_shuffle_partitions(docs))
        links = materialize(
            _build_adjacency_lists(
                texts, ranked, len(core_index), len(classes) - 1, n_buckets
            )
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        links = links.coalesce(
            max(math.ceil(min_buckets / _BUCKETS_PER_TASK), parallelism)
        )
        classes = _run_distributed_exchange(links, bigrams, classes, n_classes)
    classes_bc = docs.sparkSession.sparkContext.broadcast(classes)

    @F.arrow_udf("int")
    def lookup_class(ranks: pa.Array) -> pa.Array:
        return pa.array(classes_bc.value[ranks.to_numpy()].astype(np.int32))

    assigned = ranked.select("word", "n", lookup_class("rank").alias("word_class"))
    fixed_class = F.when(F.col("word") == END, END_CLASS).otherwise(RARE_CLASS)
    return materialize(
        assigned.union(counts.where(~is_eligible).select("word", "n", fixed_class))
    )


def run_exchange_clustering(
    bigrams: np.ndarray,
    classes: np.ndarray,
    n_classes: int,
    n_movable: int | None = None,
) -> np.ndarray:
    """Refine `classes` by reassigning one word at a time, given the full bigram count matrix.

    Up to a constant, the log likelihood is the sum of x log x over the class bigram counts minus
    the same sum over their row and column totals. Only the first `n_movable` words can be
    reassigned, and words in classes below `FIRST_WORD_CLASS` stay fixed.
    """
    classes, membership = classes.copy(), np.eye(n_classes)[classes]
    class_bigrams = membership.T @ bigrams @ membership
    for _ in range(_MAX_SWEEPS):
        previous_classes = classes.copy()
        for word in np.flatnonzero(classes[:n_movable] >= FIRST_WORD_CLASS):
            old_class = classes[word]
            self_count = bigrams[word, word]
            before = np.bincount(classes, bigrams[:, word], n_classes)
            after = np.bincount(classes, bigrams[word], n_classes)
            before[old_class] -= self_count
            after[old_class] -= self_count
            _add_word_to_class(class_bigrams, old_class, -before, -after, -self_count)
            gains = _compute_likelihood_gains(class_bigrams, before, after, self_count)
            best_class = FIRST_WORD_CLASS + gains[FIRST_WORD_CLASS:].argmax()
            classes[word] = (
                best_class if gains[best_class] > gains[old_class] + 1e-6 else old_class
            )
            _add_word_to_class(class_bigrams, classes[word], before, after, self_count)
        if np.array_equal(classes, previous_classes):
            break
    return classes


def _add_word_to_class(
    class_bigrams: np.ndarray,
    target: int,
    before: np.ndarray,
    after: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[:, target] += before
    class_bigrams[target] += after
    class_bigrams[target, target] += self_count


def _compute_likelihood_gains(
    class_bigrams: np.ndarray, before: np.ndarray, after: np.ndarray, self_count: float
) -> np.ndarray:
    """Return the log-likelihood gain of adding a word to each class, given its context counts."""

    def xlogx_delta(count: np.ndarray, increment: np.ndarray) -> np.ndarray:
        new_count = count + increment
        return new_count * np.log(np.maximum(new_count, 1)) - count * np.log(
            np.maximum(count, 1)
        )

    diagonal = np.diag(class_bigrams)
    cell_delta = xlogx_delta(class_bigrams, before[:, None]).sum(axis=0) + xlogx_delta(
        class_bigrams, after
    ).sum(axis=1)
    diagonal_correction = xlogx_delta(
        diagonal + before, after + self_count
    ) - xlogx_delta(diagonal, after)
    column_total_delta = xlogx_delta(
        class_bigrams.sum(axis=0) + after, before.sum() + self_count
    )
    return (
        cell_delta
        + diagonal_correction
        - column_total_delta
        - xlogx_delta(class_bigrams.sum(axis=1) + before, after.sum() + self_count)
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, block in iter_text_blocks(batches):
        words, counts = np.unique(tokenize_block(block)[0], return_counts=True)
        yield pa.record_batch({"word": words, "n": counts})


def _count_core_bigrams(texts: DataFrame, core_index: pd.Index) -> np.ndarray:
    """Count core word bigrams, aggregating all other words into the last row and column."""
    size = len(core_index) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for _, block in iter_text_blocks(batches):
            ranks = core_index.get_indexer(tokenize_block(block)[0]) % size
            counts += np.bincount(
                np.roll(ranks, 1) * size + ranks, minlength=len(counts)
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    return sum_to_dense_array(
        texts.mapInArrow(count_partition, "cell bigint, n bigint"), (size, size)
    )


def sum_to_dense_array(partial_counts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum (cell, n) rows into a dense array, where `cell` is a flat index."""
    table = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.flat[table["cell"].to_numpy()] = table["n"].to_numpy()
    return counts


def _build_adjacency_lists(
    texts: DataFrame, ranked: DataFrame, n_core: int, rare: int, n_buckets: int
) -> DataFrame:
    """Build adjacency lists for non-core words. Each row covers a small batch of word `ranks`.

    A link consists of a slot, a neighbour's rank and a count `n`. Slot 2i holds the predecessors
    of the row's i-th word, and slot 2i + 1 holds its successors.
    """

    def bucket_bigrams(
        first: np.ndarray, second: np.ndarray, n: np.ndarray
    ) -> pa.RecordBatch:
        word_ranks = np.concatenate([second, first])
        neighbours = np.concatenate([first, second])
        indices = np.flatnonzero((word_ranks >= n_core) & (word_ranks < rare))
        bucket_pos, bucket = np.divmod(word_ranks[indices] - n_core, n_buckets)
        order, buckets, offsets = group_by_key(bucket)
        indices = indices[order]
        packed = _pack_links(
            2 * bucket_pos[order] + (indices >= len(n)),
            neighbours[indices],
            np.tile(n, 2)[indices],
            offsets,
        )
        return pa.record_batch({"bucket": buckets, **packed})

    def merge_bucket(rows: pa.Table) -> pa.Table:
        slots, neighbours, n = _unpack_links(rows)
        links, inverse = np.unique(slots << 32 | neighbours, return_inverse=True)
        row_ids, slots = np.divmod(links >> 32, 2 * _WORDS_PER_ROW)
        ranks = np.arange(
            n_core + rows["bucket"][0].as_py(), rare, n_buckets, dtype="<i8"
        )
        row_bounds = np.arange(math.ceil(len(ranks) / _WORDS_PER_ROW) + 1)
        packed = _pack_links(
            slots,
            links & 0xFFFFFFFF,
            np.bincount(inverse, n),
            row_ids.searchsorted(row_bounds),
        )
        ranks = to_binary(ranks, np.minimum(row_bounds * _WORDS_PER_ROW, len(ranks)))
        return pa.table({"ranks": ranks, **packed})

    def count_and_bucket(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_arrays(
            parts, min(_BIGRAMS_PER_ROW * n_buckets, _MOST_GATHERED)
        ):
            pairs, n = np.unique(chunk, return_counts=True)
            yield bucket_bigrams(pairs >> 32, pairs & 0xFFFFFFFF, n)

    is_common = F.col("rank") <= BROADCAST_RANKS
    all_common = rare - 1 <= BROADCAST_RANKS
    words = (
        ranked.where(is_common).select("word", "rank").toArrow().sort_by("rank")["word"]
    )
    vocab_bc = texts.sparkSession.sparkContext.broadcast(
        np.insert(words.to_numpy(), 0, END)
    )

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        vocab_index = pd.Index(vocab_bc.value)
        for _, block in iter_text_blocks(batches):
            ranks = vocab_index.get_indexer(tokenize_block(block)[0])
            if all_common:
                ranks[ranks < 0] = rare
            pairs = np.roll(ranks, 1) << 32 | ranks
            yield pairs[pairs >= 0]

    partial_links = texts.mapInArrow(
        lambda batches: count_and_bucket(extract_bigrams(batches)), _LINKS
    )
    if not all_common:
        uncommon_links = _uncommon_bigrams(
            texts, vocab_bc, ranked.where(~is_common), rare
        ).mapInArrow(
            lambda batches: count_and_bucket(
                batch["pair"].to_numpy() for batch in batches
            ),
            _LINKS,
        )
        partial_links = partial_links.union(uncommon_links)
    schema = "ranks binary, size bigint, links binary"
    return partial_links.groupBy("bucket").applyInArrow(merge_bucket, schema)


def _rebatch_arrays(parts: Iterator[np.ndarray], min_size: int) -> Iterator[np.ndarray]:
    """Concatenate `parts` into arrays of at least `min_size` items. The last may be smaller."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part)
        if size >= min_size:
            chunk = np.concatenate(buffer)
            buffer = []
            size = 0
            yield chunk
    if size:
        yield np.concatenate(buffer)


def _uncommon_bigrams(
    texts: DataFrame, common: Broadcast, ranked: DataFrame, rare: int
) -> DataFrame:
    """Return a packed `pair` of 32-bit ranks per bigram occurrence with a word not in `common`.

    These words are less frequent than all common words, so none of them is a hot join key.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocab_index = pd.Index(common.value)
        for _, block in iter_text_blocks(batches):
            tokens, _ = tokenize_block(block)
            ranks = vocab_index.get_indexer(tokens)
            indices = np.flatnonzero(ranks < 0)
            neighbours = {"before": ranks[indices - 1], "after": ranks[indices + 1]}
            next_words = pa.array(tokens[indices + 1], mask=neighbours["after"] >= 0)
            yield pa.record_batch(
                {"word": tokens[indices], **neighbours, "follower": next_words}
            )

    def with_rank(rows: DataFrame) -> DataFrame:
        joined = rows.join(ranked.select("word", "rank"), "word", "left")
        return joined.drop("word").fillna(rare, ["rank"])

    def pack_pair(first: str, second: str) -> Column:
        return F.shiftleft(first, 32).bitwiseOR(F.col(second))

    schema = "word bigint, before bigint, after bigint, follower bigint"
    occurrences = materialize(with_rank(texts.mapInArrow(extract_occurrences, schema)))
    exploded_pairs = F.explode(
        F.array(pack_pair("before", "rank"), pack_pair("rank", "after"))
    ).alias("pair")
    uncommon_pairs = with_rank(
        occurrences.where("after < 0").selectExpr("rank AS before", "follower AS word")
    )
    mixed_pairs = occurrences.select(exploded_pairs).where("pair >= 0")
    return mixed_pairs.union(uncommon_pairs.select(pack_pair("before", "rank")))


def _pack_links(
    slots: np.ndarray, neighbours: np.ndarray, n: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Return each row's `size` and compressed `links`, byte-shuffled since most bytes are zero."""
    fields = np.stack(
        [slots, neighbours, n], axis=1, dtype="<u4", casting="unsafe"
    ).view("u1")
    codec = pa.Codec("zstd")
    links = [
        codec.compress(fields[start:end].T.tobytes(), asbytes=True)
        for start, end in pairwise(offsets)
    ]
    return {"size": pa.array(np.diff(offsets)), "links": pa.array(links, pa.binary())}


def _unpack_links(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Decode rows produced by `_pack_links` into slots, neighbours and counts."""
    codec = pa.Codec("zstd")
    parts = [
        np.frombuffer(codec.decompress(links, 12 * size), "u1").reshape(12, size)
        for size, links in zip(
            rows["size"].to_pylist(), rows["links"].to_pylist(), strict=True
        )
    ]
    byte_planes = np.hstack(parts)
    fields = np.zeros((3, byte_planes.shape[1], 8), "u1")
    for byte in range(4):
        fields[:, :, byte] = byte_planes[byte::4]
    return fields.view("<i8")[:, :, 0]


def _iter_link_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ranks, slots, neighbours and counts of each `_build_adjacency_lists` row."""
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
            slots, neighbours, n = _unpack_links(row)
            yield from_binary(row["ranks"], "<i8")[0], slots, neighbours, n.astype(
                float
            )


@contextmanager
def _broadcast_classes(links: DataFrame, classes: np.ndarray) -> Iterator[Broadcast]:
    classes_bc = links.sparkSession.sparkContext.broadcast(classes)
    try:
        yield classes_bc
    finally:
        classes_bc.destroy()


def _run_distributed_exchange(
    links: DataFrame, core_bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Refine the `classes` of all ranks until the likelihood converges.

    Simultaneous moves of neighbouring words can cancel out each other's gains. In that case the
    moves are repeatedly halved at random and retried, so that no iteration lowers the likelihood.
    """
    n_core = len(core_bigrams) - 1
    rng = np.random.default_rng(0)
    min_gain = _TOLERANCE * core_bigrams.sum()

    def get_row_classes(classes: np.ndarray) -> np.ndarray:
        return np.concatenate([classes[:n_core], np.arange(n_classes)])

    def sum_by_class(bigrams: np.ndarray, row_classes: np.ndarray) -> np.ndarray:
        membership = np.eye(n_classes)[row_classes]
        return membership.T @ bigrams @ membership

    class_bigrams = sum_by_class(core_bigrams, classes[: n_core + 1])
    likelihood = -np.inf
    while True:
        ranks, targets, gains = _find_best_moves(links, classes, class_bigrams)
        moves = rng.permutation(len(ranks))
        while True:
            new_classes = classes.copy()
            new_classes[ranks[moves]] = targets[moves]
            bigrams = _recount_bigrams(links, core_bigrams, new_classes, n_classes)
            gain = (
                _log_likelihood(sum_by_class(bigrams, get_row_classes(new_classes)))
                - likelihood
            )
            if gain >= min_gain or gains[moves].sum() < 2 * min_gain:
                break
            moves = moves[: len(moves) // 2]
        new_classes[:n_core] = run_exchange_clustering(
            bigrams, get_row_classes(new_classes), n_classes, n_core
        )[:n_core]
        class_bigrams = sum_by_class(bigrams, get_row_classes(new_classes))
        new_likelihood = _log_likelihood(class_bigrams)
        if new_likelihood < likelihood + min_gain:
            return new_classes if new_likelihood > likelihood else classes
        classes, likelihood = new_classes, new_likelihood


def _log_likelihood(class_bigrams: np.ndarray) -> float:
    cell_term, row_term, column_term = (
        (n * np.log(np.maximum(n, 1))).sum()
        for n in (class_bigrams, class_bigrams.sum(axis=1), class_bigrams.sum(axis=0))
    )
    return cell_term - row_term - column_term


def _find_best_moves(
    links: DataFrame, classes: np.ndarray, class_bigrams: np.ndarray
) -> list[np.ndarray]:
    """Return the ranks, target classes and gains of the non-core words that should be reassigned.

    For words that are infrequent relative to the class sizes, the gain is approximated by the
    change in log likelihood of their neighbours' classes; more frequent words use the exact gain.
    Unassigned words always move. If all of a word's neighbours are also unassigned, its class is
    initialized round-robin by rank, as for core words.
    """
    n_classes = len(class_bigrams)
    probs = np.vstack(
        [
            smoothed / smoothed.sum(axis=0)
            for smoothed in (class_bigrams + 0.5, class_bigrams.T + 0.5)
        ]
    )
    log_probs = np.log(probs)
    exact_threshold = _LIGHT_SHARE * class_bigrams[FIRST_WORD_CLASS:].sum(axis=1).min()

    def propose_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ranks, slots, neighbours, n in _iter_link_rows(batches):
            cells = slots * n_classes + classes_bc.value[neighbours]
            contexts = np.bincount(cells, n, len(ranks) * 2 * n_classes).reshape(
                len(ranks), -1
            )
            scores = (contexts @ log_probs).round(6)
            word_indices = np.arange(len(ranks))
            old_classes = classes_bc.value[ranks]
            n_tokens = contexts[:, :n_classes].sum(axis=1)
            for i in np.flatnonzero(
                (n_tokens > exact_threshold) & (old_classes != RARE_CLASS)
            ):
                incoming = slice(*slots.searchsorted([2 * i, 2 * i + 1]))
                self_count = n[incoming][neighbours[incoming] == ranks[i]].sum()
                scores[i] = _compute_exact_gains(
                    class_bigrams, contexts[i], old_classes[i], self_count
                ).round(6)
            targets = FIRST_WORD_CLASS + scores[:, FIRST_WORD_CLASS:].argmax(axis=1)
            n_unassigned = contexts[:, [RARE_CLASS, n_classes + RARE_CLASS]].sum(axis=1)
            needs_init = (old_classes == RARE_CLASS) & (n_unassigned == 2 * n_tokens)
            targets[needs_init] = FIRST_WORD_CLASS + ranks[needs_init] % (
                n_classes - FIRST_WORD_CLASS
            )
            gain = scores[word_indices, targets] - scores[word_indices, old_classes]
            moves = pa.record_batch(
                {"rank": ranks, "target": targets.astype(np.int16), "gain": gain}
            )
            yield moves.filter((gain > 0) | (old_classes == RARE_CLASS))

    with _broadcast_classes(links, classes) as classes_bc:
        moves = links.mapInArrow(
            propose_moves, "rank bigint, target smallint, gain double"
        ).toArrow()
    return [column.to_numpy() for column in moves.sort_by("rank").columns]


def _compute_exact_gains(
    class_bigrams: np.ndarray, context: np.ndarray, old_class: int, self_count: float
) -> np.ndarray:
    """Return `_compute_likelihood_gains` for a word after removing it from `old_class`."""
    before, after = context.reshape(2, -1) - self_count * (
        np.arange(len(class_bigrams)) == old_class
    )
    remaining_bigrams = class_bigrams.copy()
    _add_word_to_class(remaining_bigrams, old_class, -before, -after, -self_count)
    return _compute_likelihood_gains(remaining_bigrams, before, after, self_count)


def _recount_bigrams(
    links: DataFrame, core_bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Recount all bigrams, with one row and column per core word and per non-core word class."""
    n_core = len(core_bigrams) - 1
    size = n_core + n_classes

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_classes * 2 * size)
        for ranks, slots, neighbours, n in _iter_link_rows(batches):
            word_classes = classes_bc.value[ranks].astype(int)[slots >> 1]
            class_indices = n_core + classes_bc.value[neighbours].astype(int)
            neighbour_indices = np.where(neighbours < n_core, neighbours, class_indices)
            np.add.at(
                counts, (2 * word_classes + (slots & 1)) * size + neighbour_indices, n
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    with _broadcast_classes(links, classes) as classes_bc:
        context_counts = sum_to_dense_array(
            links.mapInArrow(count_partition, "cell bigint, n double"),
            (n_classes, 2, size),
        )
    bigrams = np.zeros((size, size))
    bigrams[:n_core, :n_core] = core_bigrams[:-1, :-1]
    bigrams[:, n_core:], bigrams[n_core:] = context_counts[:, 0].T, context_counts[:, 1]
    # Rare words have no adjacency lists, so derive their counts by subtracting from the totals.
    rare = n_core + RARE_CLASS
    bigrams[rare, n_core:] = context_counts[:, 0, rare]
    bigrams[rare, :n_core] = core_bigrams[-1, :-1] - bigrams[n_core:, :n_core].sum(
        axis=0
    )
    bigrams[:n_core, rare] = core_bigrams[:-1, -1] - bigrams[:n_core, n_core:].sum(
        axis=1
    )
    bigrams[rare, rare] = core_bigrams[-1, -1] - bigrams[n_core:, n_core:].sum()
    return bigrams
