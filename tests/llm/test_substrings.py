"""Test substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from readflow.llm import substrings
from readflow.llm.substrings import level_lengths, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def brute_force(docs, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ngram_counts = Counter(
        ngram for _, text in docs for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text in docs:
        words = split_words(text)
        removed_positions = {
            i + offset
            for i, ngram in enumerate(get_ngrams(words))
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def collect_results(df):
    return [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in df.collect()
    ]


def make_docs_with_duplicates():
    docs = []
    for length in (8, 17, 18, 34, 35, 36, 70, 200):
        shared_words = generate_words(f"shared {length}", length)
        docs += [
            " ".join(shared_words + generate_words(len(docs), 40)),
            "\n ".join(generate_words(-len(docs) - 1, 50) + shared_words),
        ]
    near_duplicate = generate_words("near", 300)
    near_duplicate[100], near_duplicate[134], near_duplicate[170] = "x", "y", "z"
    docs += [
        text("near", 300),
        " ".join(near_duplicate),
        " ".join(generate_words("self", 40) * 2),
        "la " * 35,
        "lo " * 36,
    ]
    docs += [
        text("case", 50),
        text("case", 50).upper(),
        text("long", 60_000) + " " + text("near", 60),
        *EDGE_CASE_TEXTS,
    ]
    duplicate_row = (90, text("row", 45))
    edge_case_id_rows = [
        (90, text("same id", 45)),
        (None, text("no id", 80)),
        (None, text("no id", 40)),
    ]
    return [*enumerate(docs), duplicate_row, duplicate_row, *edge_case_id_rows]


def test_matches_brute_force_with_injected_duplicates_and_edge_cases(spark):
    docs = make_docs_with_duplicates()
    result = remove_repeats(with_conflicting_columns(create_df(spark, docs)))
    assert_same_rows(collect_results(result), brute_force(docs, 35))
    assert result.where("key != 'extra' OR start != 'extra' OR `a.b` != 1").isEmpty()


@pytest.mark.parametrize(
    ("window", "first_length"), [(12, 2), (7, 1), (10, 4), (9, 20)]
)
def test_matches_brute_force_with_small_vocabulary(spark, window, first_length):
    rng = random.Random(window)
    docs = [
        (
            doc_id,
            " ".join(rng.choices("ab" if window > 7 else "abc", k=rng.randint(0, 70))),
        )
        for doc_id in range(25)
    ]
    expected = list(brute_force(docs, window))
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_same_rows(
        collect_results(remove_repeats(create_df(spark, docs), window, first_length)),
        expected,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [
        (1, " One\ttwo\n\na b  c\nend. \n"),
        (2, "first a b c"),
        (3, None),
        (4, " left \t alone "),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeats(create_df(spark, docs), window=3).collect()
    }
    assert [rows_by_id[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        " One\ttwo\n\nend. \n",
        "first ",
        None,
        " left \t alone ",
    ]
    assert [
        [tuple(span) for span in rows_by_id[doc_id].repeats] for doc_id in (1, 4)
    ] == [[(2, 3)], []]


def test_stops_early_when_no_candidates_remain(spark, monkeypatch):
    levels = []
    original_survivors = substrings._survivors
    monkeypatch.setattr(
        substrings,
        "_survivors",
        lambda *args: levels.append(args[-1][-1]) or original_survivors(*args),
    )
    docs = [
        (
            doc_id,
            f"{text(doc_id, 50)} {text('short phrase', 5)} {text(-doc_id - 1, 50)}",
        )
        for doc_id in range(6)
    ]
    assert remove_repeats(create_df(spark, docs)).where("n_removed > 0").isEmpty()
    assert levels == [9] and level_lengths(35, 9) == [9, 18, 35]


def test_empty_input(spark):
    assert remove_repeats(create_df(spark, [])).collect() == []
