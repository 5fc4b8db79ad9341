import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, generate_text
from wordfall.llm.packing import pack_documents, plan_windows, explode_pieces
from wordfall.llm.text_blocks import TextBlock
from wordfall.llm.tokenizing import BlockTokenizer

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "it",
    "É",
    "漢",
]
FRAGMENTS += ["12", ".", "!?", ",", "🙂", "́", "\0", "<|endoftext|>", "<|", "—"]


def tokenizer_file(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_block_tokenizer_matches_full_text_tokenization(name):
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    block_tokenizer = BlockTokenizer(tokenizer_json)
    edge_case_strategy = st.lists(st.sampled_from(FRAGMENTS)).map("".join)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.none() | st.text() | edge_case_strategy, max_size=4))
    def assert_token_ids_match(texts):
        ids, bounds = block_tokenizer.encode(TextBlock(pa.array(texts, pa.string())))
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected

    assert_token_ids_match()


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 90), max_size=60),
    st.sampled_from([[32, 16, 8], [20, 3], [7]]),
)
def test_plan_assigns_each_token_once_and_fills_all_but_last_window(lengths, tiers):
    token_counts, padding_sizes = Counter(), []
    for context, windows in plan_windows(lengths, tiers):
        padding_sizes += [
            context - sum(piece.length for piece in window) for window in windows
        ]
        token_counts.update(
            (p.doc, p.start + i)
            for window in windows
            for p in window
            for i in range(p.length)
        )
    assert token_counts == Counter(
        (doc, i) for doc, length in enumerate(lengths) for i in range(length)
    )
    assert not any(padding_sizes[:-1]) and all(
        0 <= padding < tiers[-1] for padding in padding_sizes
    )


def test_plan_assigns_tiers_by_length_and_fills_long_windows_with_short_documents():
    plan = {
        context: sorted([piece.length for piece in window] for window in windows)
        for context, windows in plan_windows([44, 20, 16, 10, 6, 5, 3], [32, 16, 8])
    }
    assert plan == {32: [[20, 12], [32]], 16: [[10, 6], [16]], 8: [[5, 3]]}


@pytest.mark.usefixtures("any_limits")
def test_packed_pieces_reconstruct_document_tokens(spark):
    rng = random.Random(0)
    rows = [
        (i, generate_text(i, rng.randint(1, 700))) for i in range(150)
    ] + EDGE_CASE_TEXTS
    pieces = explode_pieces(pack_documents(make_documents_df(spark, rows))).collect()

    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    actual, sequence_lengths = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.length == len(ids)
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected
    contexts = {piece.sequence_id: piece.context for piece in pieces}
    assert all(
        sequence_lengths[sequence_id] <= context
        for sequence_id, context in contexts.items()
    )
    assert sequence_lengths.total() > 0.995 * sum(contexts.values())


def test_steps_have_one_context_length_equal_token_counts_and_sorted_attention_costs(
    spark,
):
    rng = random.Random(1)
    rows = [(i, generate_text(i, int(rng.expovariate(1 / 12)))) for i in range(600)]
    result, reversed_input_result = (
        pack_documents(
            make_documents_df(spark, input_rows, 1),
            contexts=[16, 64],
            sequences_per_step=4,
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert result == reversed_input_result
    steps = defaultdict(list)
    for sequence in result:
        steps[sequence.context, sequence.step_id].append(sequence.attention_cost)
    assert len({step for _, step in steps}) == len(steps)
    for context in (16, 64):
        costs = [steps[key] for key in sorted(steps) if key[0] == context]
        assert {len(step) * context for step in costs[:-1]} == {256}
        assert all(
            min(step) >= max(next_step) for step, next_step in zip(costs, costs[1:])
        )


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(make_documents_df(spark, [])).count() == 0
