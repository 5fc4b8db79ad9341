"""Synthetic test documents: generated text and edge-case rows."""

import random

from wordfall.llm.tables import TABLE_SCHEMAS
from wordfall.sources.tables import create_literal_df

SYLLABLES = {
    "aa": "ka ko mi na ru so te ya".split(),
    "bb": "sch ung ein keit lö zü ach ber".split(),
    "cc": "при вет мир да го жи ло чё".split(),
}

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row score count key size shard node words shingles text_sha256 kept digest id label toxic "
    "bytes payload value_hash doc_key training fold"
).split()


def generate_text(seed, n_words, lang="aa"):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(f"{lang}{seed}")
    sentences = []
    while n_words > 0:
        length = min(n_words, rng.randint(5, 14))
        words = (
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + ".")
        n_words -= length
    return " ".join(sentences)


def replace_words(text, positions, prefix):
    """Replace the words at `positions` with placeholders that start with `prefix`."""
    words = text.split()
    return " ".join(
        f"{prefix}x{i}" if i in positions else word for i, word in enumerate(words)
    )


LONG_TEXT = generate_text("long", 120_000)

EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "?!"),
    (9005, "Ünïcödé İß 漢字 🙂 é \x00 end"),
    (9006, LONG_TEXT),
    (9007, "x" * 50_000),
    (9008, generate_text("repeated", 40)),
    (9008, generate_text("repeated", 40)),
    (9009, generate_text("one text of an id", 40)),
    (9009, generate_text("another text of it", 40)),
    (None, generate_text("no id", 40)),
    (None, generate_text("repeated", 40)),
    (None, None),
    (-5, "ko"),
]


def make_documents_df(spark, rows, n_partitions=3):
    """Build a documents DataFrame with conflicting columns from (doc_id, text[, lang[, source]])."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return with_conflicting_columns(
        create_literal_df(spark, rows_with_length, TABLE_SCHEMAS["documents"]),
        n_partitions,
    )


def with_conflicting_columns(df, n_partitions=3):
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    ).coalesce(n_partitions)


def table(spark, name, rows):
    return with_conflicting_columns(create_literal_df(spark, rows, TABLE_SCHEMAS[name]))


def make_labels_df(spark, rows, label_col):
    return create_literal_df(spark, rows, f"doc_id bigint, {label_col} int")
