"""Run the pipeline end to end on a corpus with injected data quality issues and check each stage's output."""

from collections import Counter

import numpy as np

import corpus_pipeline
from readflow.queries.dataset import OUTPUT_SETTING
from readflow.sources.storage import Output
from tests.llm.corpus import (
    create_df,
    generate_words,
    text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_packing import validate_sequences
from tests.llm.test_tokens import encode
from tests.support import configured

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run_pipeline_on_docs(spark, tmp_path, docs, labels):
    docs_df = with_conflicting_columns(create_df(spark, docs, DOCUMENTS_SCHEMA))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    with configured(spark, {OUTPUT_SETTING: str(tmp_path)}):
        packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    stage_dfs = [
        Output(spark, f"{tmp_path}/corpus_pipeline").read_table(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    return *(stage_df.collect() for stage_df in stage_dfs), packed


def test_each_stage_removes_only_expected_data(spark, tmp_path):
    clean = {doc_id: text(doc_id, 60 + 7 * doc_id) for doc_id in range(60)} | {
        60: text("long", 9000)
    }
    low_quality = {
        doc_id: " ".join(
            f"{word}###" for word in generate_words(doc_id, 7 * doc_id - 650)
        )
        for doc_id in range(100, 140)
    }
    low_quality |= {140: None, 141: ""}
    duplicates = {200: clean[1], 201: clean[2] + " again"}
    with_boilerplate = {
        doc_id: f"{text(doc_id, 150)} {text('shared', 55)}" for doc_id in (300, 301)
    }
    boilerplate_only = {302: f"{text('shared', 55)}\n{text('shared', 55)}"}
    texts = clean | low_quality | duplicates | with_boilerplate | boilerplate_only
    docs = [
        (
            doc_id,
            doc_text,
            None,
            ["a", "a", "b", None][doc_id % 4],
            doc_text and len(doc_text) or None,
        )
        for doc_id, doc_text in texts.items()
    ]
    labels = [(doc_id, int(doc_id not in low_quality)) for doc_id in texts]
    filtered, deduplicated, repeats_removed, mixed, packed = run_pipeline_on_docs(
        spark, tmp_path, [*docs, docs[0]], labels
    )

    assert sorted(row.doc_id for row in filtered) == sorted(
        [0, *(texts.keys() - low_quality.keys())]
    )
    assert sorted(row.doc_id for row in deduplicated) == [
        *clean,
        *with_boilerplate,
        *boilerplate_only,
    ]
    assert {row.doc_id: row.text for row in repeats_removed} == clean | {
        doc_id: text(doc_id, 150) + " " for doc_id in with_boilerplate
    }
    assert all(row.n_chars == len(row.text) for row in repeats_removed) and set(
        mixed
    ) < set(repeats_removed)

    total_words = sum(len(split_words(row.text)) for row in repeats_removed)
    for source, weight in {"a": 1, "b": 2, None: 3}.items():
        word_counts = [
            len(split_words(row.text)) for row in mixed if row.source == source
        ]
        assert abs(sum(word_counts) - total_words * weight / 6) <= (
            4500 if source == "a" else 250
        )

    validate_sequences(packed, 2048)
    expected = Counter(
        (row.doc_id, *token)
        for row in mixed
        for token in enumerate([*encode(row.text).ids, 0])
    )
    pieces = (
        (row.doc_id, enumerate(np.frombuffer(row.ids, "<u4").tolist(), row.start))
        for row in packed
    )
    assert (
        Counter((doc_id, *token) for doc_id, tokens in pieces for token in tokens)
        == expected
    )


def test_empty_input(spark, tmp_path):
    assert run_pipeline_on_docs(spark, tmp_path, [], []) == ([], [], [], [], [])
