"""Check that each query with a unique correct result matches its brute-force implementation."""

import pytest

from readflow.cli import QUERIES
from tests.bruteforce import alignments, alleles, hits, reads, search
from tests.support import assert_same_rows

BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (reads, search, hits, alignments, alleles)
    for name in QUERIES
    if hasattr(module, name)
}


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_query_equals_brute_force(name, run, tables, request):
    expected = list(BRUTE_FORCE[name](tables))
    assert expected or request.config.getoption(
        "--tables"
    ), "the built world must give every query some rows"
    assert_same_rows(run(QUERIES[name]), expected)
