import random

import pytest
import regex

from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
    table,
)
from tests.support.compare import assert_rows_equal
from wordfall.llm.decontamination import (
    choose_band_bits,
    drop_contaminated,
    find_contamination,
)


def get_shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


@pytest.mark.usefixtures("any_limits")
def test_find_contamination_matches_brute_force(spark):
    rng = random.Random(0)
    items = [
        (i, generate_text(f"item{i}", n, "bb"))
        for i, n in enumerate([5, 6, 9, 14, 29, 29, 60, 300])
    ]
    rows = [
        (100, f"{LONG_TEXT} {items[0][1]}"),
        (101, items[3][1].upper().replace(" ", ",\n")),
    ]
    for i in range(60):
        passage = replace_words(
            rng.choice(items)[1], {rng.randrange(40) for _ in range(i % 3)}, i
        )
        rows.append(
            (
                i,
                f"{generate_text(i, rng.randrange(500))} {passage} {generate_text(-i, rng.randrange(500))}",
            )
        )
    rows += [*EDGE_CASE_TEXTS, (None, items[2][1]), rows[3]]
    items += [items[4], (None, items[6][1]), (20, None), (21, "..."), (22, "Ko!")]

    expected = set()
    benchmark_shingles = [(item_id, get_shingles(text)) for item_id, text in items]
    for doc_id, doc_shingles in ((doc_id, get_shingles(text)) for doc_id, text in rows):
        for item_id, item_shingles in benchmark_shingles:
            if (
                item_shingles
                and len(doc_shingles & item_shingles) / len(item_shingles) >= 0.8
            ):
                expected.add(
                    (
                        doc_id,
                        item_id,
                        len(doc_shingles & item_shingles) / len(item_shingles),
                    )
                )
    assert {(100, 0, 1.0), (101, 3, 1.0), (-5, 22, 1.0)} < expected
    assert any(containment == 0.8 for *_, containment in expected)

    matches_df = find_contamination(
        make_documents_df(spark, rows), table(spark, "benchmark", items)
    )
    assert_rows_equal(matches_df.select("doc_id", "item_id", "containment"), expected)


def test_longer_documents_and_shorter_items_get_more_bands():
    assert (
        choose_band_bits(14, 4, 0.8, 1e-6)
        > choose_band_bits(10, 4, 0.8, 1e-6)
        > choose_band_bits(10, 8, 0.8, 1e-6)
    )
    assert choose_band_bits(4, 8, 0.8, 1e-6) == 0


def test_drops_only_contaminated_rows(spark):
    item = generate_text("item", 20, "bb")
    clean_rows = [(1, generate_text(1, 30)), (None, None), (None, "ko"), (3, "")]
    docs = make_documents_df(
        spark, [*clean_rows, clean_rows[0], (1, item), (None, f"So: {item}")]
    )
    decontaminated_df = drop_contaminated(docs, table(spark, "benchmark", [(0, item)]))
    assert decontaminated_df.columns == docs.columns
    assert_rows_equal(
        decontaminated_df.select("doc_id", "text"), [*clean_rows, clean_rows[0]]
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c d e")]), ([(1, "a b c d e")], [])]
)
def test_empty_input_returns_no_matches(spark, rows, items):
    assert (
        find_contamination(
            make_documents_df(spark, rows), table(spark, "benchmark", items)
        ).count()
        == 0
    )
