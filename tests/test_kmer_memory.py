"""Test that k-mer extraction uses bounded worker memory regardless of batch size."""

import tracemalloc

import pyarrow as pa
import pytest

from readflow.operators import kmers
from readflow.operators.reference import TILE_SIZE
from tests.test_planted import bases


@pytest.mark.parametrize("cut", [kmers.reference_kmers, kmers.read_kmers])
def test_extracts_kmers_from_large_batch_in_bounded_memory(spark, monkeypatch, cut):
    tiles_df = spark.createDataFrame([], "contig string, tile bigint, seq string")
    captured_calls = []

    def spy_map_in_arrow(df, map_func, schema, map_in_arrow=type(tiles_df).mapInArrow):
        captured_calls.append((map_func, df.columns))
        return map_in_arrow(df, map_func, schema)

    monkeypatch.setattr(type(tiles_df), "mapInArrow", spy_map_in_arrow)
    cut(tiles_df, 19)
    ((map_func, columns),) = captured_calls
    # The sequence is synthetic.
    row = {
        "contig": "c",
        "tile": 0,
        "origin": 0,
        "own_start": 0,
        "own_end": TILE_SIZE,
        "seq": bases("tile", TILE_SIZE),
    }
    batch = pa.RecordBatch.from_pylist([row] * 2500).select(columns)
    tracemalloc.start()
    try:
        n_kmers = sum(map(len, map_func([batch])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_kmers == 2500 * (TILE_SIZE - 18)
    assert peak_bytes < 40 << 20
