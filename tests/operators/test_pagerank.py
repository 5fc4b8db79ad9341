import random

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.tables import EDGE_CASE_TEXTS, make_lines_df
from wordfall.operators.text.pagerank import word_pagerank


@pytest.mark.usefixtures("any_limits")
def test_pagerank_handles_hub_self_loops_and_dangling_nodes(spark):
    rng = random.Random(3)
    texts = [
        f"hub w{rng.randrange(40)} w{rng.randrange(60)}" for _ in range(100)
    ] + EDGE_CASE_TEXTS
    assert_rows_equal(
        word_pagerank(make_lines_df(spark, texts), steps=7),
        brute_force.pagerank(texts, 7),
    )


def test_scores_are_uniform_without_bigrams(spark):
    scores_df = word_pagerank(make_lines_df(spark, ["a", "b\nc", "d"]), steps=2)
    assert_rows_equal(scores_df, [(word, 0.25) for word in "abcd"])
