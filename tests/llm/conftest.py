import os
from pathlib import Path

import duckdb
import pytest

from wordfall.llm import (
    class_ngrams,
    decontamination,
    near_duplicates,
    packing,
    selection,
    sharding,
    text_blocks,
    tokenizing,
    word_classes,
)
from wordfall.llm.tables import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def generated():
    """Return the directory containing the generated tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def ask(generated):
    """Yield a function that runs a DuckDB query against the generated tables."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{generated}/{table_name}.parquet").create_view(
                table_name
            )
        yield lambda query: connection.sql(query).fetchall()


@pytest.fixture
def tiny_limits(tiny_limits, monkeypatch):
    """Extend `tiny_limits` to also lower the size limits of the training-data operators."""
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(selection, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(sharding, "HISTOGRAM_BINS", 32)
    monkeypatch.setattr(packing, "POOL_TOKENS", 20_000)
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 30_000)
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(class_ngrams, "BROADCAST_WORDS", 10)
    monkeypatch.setattr(word_classes, "BROADCAST_RANKS", 10)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_STRIP", 2_000)
