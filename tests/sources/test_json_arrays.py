import json

import pytest
from pyspark.errors import PythonException

from wordfall.sources import json_arrays
from wordfall.sources.json_arrays import read_json_array_records

# Synthetic records with JSON delimiters and escape characters inside string values.
RECORDS = [
    {"id": i, "text": '"}],[{' + "\\" * i + '"é', "in": [{"a": [[]]}] * (i % 3)}
    for i in range(30)
]


@pytest.mark.parametrize("chunk_bytes", [7, 300, 10**6])
def test_returns_one_line_per_record_regardless_of_chunk_boundaries(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(json_arrays, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(json_arrays, "CHUNKS_PER_TASK", 1000)
    (tmp_path / "a.json").write_text(
        json.dumps(RECORDS[:20], indent=1, ensure_ascii=False), "utf-8"
    )
    (tmp_path / "b.json").write_text(json.dumps([*RECORDS[20:], {}]))
    (tmp_path / "c.json").write_text(" [ ]\n")
    lines = [
        line for (line,) in read_json_array_records(spark, str(tmp_path)).collect()
    ]
    assert sorted(map(json.loads, lines), key=lambda record: record.get("id", 99)) == [
        *RECORDS,
        {},
    ]
    assert not any("\n" in line for line in lines)


def test_truncated_array_raises(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps(RECORDS)[:-1])
    with pytest.raises(PythonException, match="cut off"):
        read_json_array_records(spark, str(tmp_path / "a.json")).collect()
