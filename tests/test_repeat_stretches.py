"""Test that every segment of a long region of high-frequency k-mers is aligned.

The genome and all reads are synthetic.
"""

import pytest

from readflow.options import MemOptions, SwOptions
from tests.bruteforce.basics import revcomp
from tests.test_planted import align_templates, bases
from tests.test_repeat_copies import build_index

# Adjacent satellites start and end with different bases, so no match extends across a junction by chance.
SATELLITES = {
    name: (flank + bases(f"unit {name}", 18) + flank) * 600
    for name, flank in zip("abcdef", "ACACAC")
}
UNIT = bases("scattered unit", 20)
ARRAYS = {"short_arrays": "N".join([UNIT * 20] * 200), "long_array": UNIT * 50}


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return build_index(
        spark, SATELLITES | ARRAYS, tmp_path_factory.mktemp("satellites")
    )


@pytest.mark.parametrize(
    "options", [MemOptions.preset("assembly"), SwOptions()], ids=["assembly", "local"]
)
def test_aligns_each_adjacent_frequent_repeat_separately(index, options):
    two_repeat_read = "".join(SATELLITES[name][2000:5000] for name in "ab")
    six_repeat_read = "".join(satellite[2000:2400] for satellite in SATELLITES.values())
    results = align_templates(
        index, [two_repeat_read, revcomp(two_repeat_read), six_repeat_read], options
    )
    segments = [
        sorted((record.contig, record.score) for record in records)
        for records in results
    ]
    assert segments == [[("a", 3000), ("b", 3000)]] * 2 + [
        [(name, 400) for name in SATELLITES]
    ]


def test_finds_long_match_among_many_prefix_matches(index):
    (records,) = align_templates(index, [UNIT * 50], MemOptions.preset("assembly"))
    assert [(record.contig, record.pos, record.cigar) for record in records] == [
        ("long_array", 1, "1000M")
    ]
