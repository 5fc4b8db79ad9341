import unicodedata

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wordfall.llm import text_blocks
from wordfall.llm.arrays import (
    from_binary,
    group_by_key,
    concat_ranges,
    reduce_rows,
    to_binary,
)
from wordfall.llm.text_blocks import CONTROL, DIGIT, LOWER, TextBlock, hash_spans


def extract_words(text):
    cleaned_chars = (
        c if unicodedata.category(c)[0] in "LMN" else " " for c in text or ""
    )
    lowercased = (
        c.lower() if len(c.lower().encode()) == len(c.encode()) else c
        for c in cleaned_chars
    )
    return "".join(lowercased).split()


@settings(deadline=None)
@given(st.lists(st.none() | st.text(), max_size=5))
def test_words_and_hashes_match_per_character_reference(texts):
    block = TextBlock(pa.array(texts, pa.string()))
    char_classes, lowercased = block.characters()
    starts, ends, bounds = block.runs(char_classes >= DIGIT)
    words = [
        lowercased[start:end].tobytes().decode() for start, end in zip(starts, ends)
    ]
    assert [words[a:b] for a, b in zip(bounds, bounds[1:])] == [
        extract_words(text) for text in texts
    ]
    hashes = hash_spans(lowercased, starts, ends).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_long_word_hash_depends_on_every_byte_and_position():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * 41,
        "a" * 41 + "\0",
    ]
    block = TextBlock(pa.array([" ".join(words)]))
    starts, ends, _ = block.runs(block.data != ord(" "))
    assert len(set(hash_spans(block.data, starts, ends))) == len(words)


def test_invalid_utf8_bytes_are_classified_as_control():
    # Intentionally invalid UTF-8: a lead byte with no continuation byte, and an unexpected continuation byte.
    char_classes, _ = TextBlock(pa.array([b"a\xc3b\x80\xf0"])).characters()
    assert char_classes[1:6].tolist() == [LOWER, CONTROL, LOWER, CONTROL, CONTROL]


def test_blocks_cover_all_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 1000)
    texts = ["a" * 300, None, "b" * 5000, "", "c" * 700, "d"]
    blocks = list(text_blocks.iter_text_blocks([pa.record_batch({"text": texts})]))
    assert len(blocks) > 2
    assert [text for batch, _ in blocks for text in batch["text"].to_pylist()] == texts


def test_ragged_arrays():
    values = np.array([5, 7, 9], "<u2")
    bounds = np.array([0, 0, 2, 2, 3, 3])
    assert reduce_rows(np.add, values, bounds).tolist() == [0, 12, 0, 9, 0]
    unpacked = from_binary(to_binary(values, bounds)[2:], "<u2")
    assert [part.tolist() for part in unpacked] == [[9], [0, 0, 1, 1]]
    assert concat_ranges(np.array([4, 9, 1]), np.array([2, 0, 1])).tolist() == [4, 5, 1]
    assert [part.tolist() for part in group_by_key(np.array([3, 0, 3]))] == [
        [1, 0, 2],
        [0, 3],
        [0, 1, 3],
    ]
