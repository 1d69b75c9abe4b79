"""Test that kernel memory usage and output size stay bounded in repetitive regions.

All sequences are synthetic.
"""

import tracemalloc

import pyarrow as pa

from readflow.kernels import alignment, placements
from readflow.options import BacktrackOptions, MemOptions
from tests.test_planted import bases, mutate_bases


def test_drops_placements_scoring_much_worse_than_best_for_read():
    seq = bases("read", 100)
    base_row = {
        "seq": seq,
        "strand": "+",
        "diagonal": 0,
        "window_start": 0,
        "max_diff": 5,
    }
    mismatch_counts = [(1, 0), (2, 3), (1, 1), (2, 4), (1, 2), (2, 5), (1, 3)]
    rows = [
        base_row
        | {"read_id": read_id, "window": mutate_bases(seq, *range(40, 40 + 10 * n, 10))}
        for read_id, n in mismatch_counts
    ]
    ((row_indices, columns),) = placements.check_candidates(
        pa.RecordBatch.from_pylist(rows), BacktrackOptions()
    )
    assert list(zip(row_indices, columns["score"])) == [(0, 0), (1, 9), (2, 3), (3, 12)]


def tandem_chains(n_chains, read_len):
    """Build a batch of chains over a read's first 1000 bases, with one seed (and path) on each of 200 diagonals."""
    repeat_unit = bases("unit", 10)
    seeds = [
        {"offset": 0, "diagonal": 10 * shift, "n_bases": 1000} for shift in range(200)
    ]
    row = {
        "seq": repeat_unit * 100,
        "window": repeat_unit * 300,
        "strand": "+",
        "window_start": 0,
        "seeds": seeds,
    }
    return pa.RecordBatch.from_pylist(
        [row | {"piece_start": 0, "piece_end": 1000, "read_len": read_len}] * n_chains
    )


def test_extends_chains_with_many_paths_in_bounded_memory():
    batch = tandem_chains(150, 1000)
    options = MemOptions.preset("pore")
    tracemalloc.start()
    try:
        scores = [
            score
            for _, columns in alignment.align_chains(batch, options)
            for score in columns["score"]
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert scores == [1000] * 150 * 200
    assert peak_bytes < 100 << 20


def test_is_open_propagates_to_all_path_batches_of_chain(monkeypatch):
    """Only the first path leaves room in the window to extend the read further."""
    seeds = [
        {"offset": 0, "diagonal": diagonal, "n_bases": 500} for diagonal in (0, 2500)
    ]
    (row,) = tandem_chains(1, 5000).to_pylist()
    monkeypatch.setattr(alignment, "_PATH_BASES_AT_ONCE", 1000)
    results = alignment.align_chains(
        pa.RecordBatch.from_pylist([row | {"seeds": seeds}]), MemOptions.preset("pore")
    )
    assert [columns["is_open"].tolist() for _, columns in results] == [[True], [True]]
