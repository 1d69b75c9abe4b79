"""Test the corpus queries on the provided tables against reference SQL and quality labels."""

import duckdb
import pytest

from readflow.llm import queries
from tests.llm.corpus import get_test_data_path
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [queries.nearest_embeddings, queries.archived_pages, queries.repeated_passages],
)
def test_query_matches_reference_sql(spark, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{get_test_data_path()}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries, query.__name__.upper())).fetchall()
    assert expected
    assert_same_rows(query(spark, get_test_data_path()).collect(), expected)


def keep_rate_by_quality(spark, predictions_df):
    labelled_df = predictions_df.join(
        queries.read_table(spark, get_test_data_path("sf0.1"), "labels"), "doc_id"
    )
    return dict(labelled_df.groupBy("quality").avg("kept").collect())


def test_classifier_is_accurate_on_held_out_labels(spark):
    scores_df = queries.quality_scores(spark, get_test_data_path("sf0.1"))
    keep_rates = keep_rate_by_quality(
        spark, scores_df.where("held_out").selectExpr("doc_id", "predicted AS kept")
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_rules_agree_with_quality_labels(spark):
    rule_results_df = queries.rule_verdicts(spark, get_test_data_path("sf0.1"))
    keep_rates = keep_rate_by_quality(
        spark, rule_results_df.selectExpr("doc_id", "int(kept) AS kept")
    )
    assert keep_rates[1] > 0.9 and keep_rates[0] < 0.1
