"""Compare the corpus queries that can be expressed in SQL against their reference SQL."""

import pyarrow.parquet as pq
import pytest

from millwatch.llm import frames, queries, statements
from millwatch.plans.dataset import table_path
from tests.awkward import make_arrow_table
from tests.checking import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    generate_prose,
    run_reference_sql,
)

REFERENCE_SQL = {
    queries.exact_copies: statements.EXACT_DEDUP_SQL,
    queries.near_copies: statements.NEAR_DEDUP_SQL,
    queries.rule_verdicts: statements.QUALITY_RULES_SQL,
    queries.texts_without_boilerplate: statements.LINE_DEDUP_SQL,
}


def write_data_dir(path, texts):
    rows = [
        (n, text, None, f"site{n % 7}" if n % 5 else None)
        for n, text in enumerate(texts)
    ]
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), table_path(path, "documents")
    )
    return str(path)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_same_table(
        query(spark, data_dir), run_reference_sql(REFERENCE_SQL[query], data_dir)
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_handles_edge_cases_without_broadcast(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", -1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1),
        apply_random_edits(generate_prose(1), 1, 1),
        "a b c " * 30,
        "x\n \nx\n \nx ",
    ]
    texts += [text and text.upper() for text in texts]
    texts += [f"{generate_prose(n, 5)}\n Shared line \r\n\nend{n}" for n in range(9)]
    data_dir = write_data_dir(tmp_path, texts)
    assert_same_table(
        query(spark, data_dir), run_reference_sql(REFERENCE_SQL[query], data_dir)
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_handles_empty_table(spark, tmp_path, query):
    data_dir = write_data_dir(tmp_path, [])
    assert_same_table(
        query(spark, data_dir), run_reference_sql(REFERENCE_SQL[query], data_dir)
    )
