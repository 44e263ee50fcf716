"""Tests for each stage of the corpus pipeline. The texts and the toxic phrase are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from millwatch.plans.dataset import table_path
from millwatch.sources.folders import Folder
from millwatch.workspace import as_work_table, get_shared_folder
from tests.awkward import make_arrow_table
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    apply_random_edits,
    generate_prose,
)


def write_data_dir(path, labels):
    for name, rows, schema in [
        ("documents", [], DOCUMENTS_SCHEMA),
        ("labels", labels, LABELS_SCHEMA),
    ]:
        pq.write_table(make_arrow_table(rows, schema), table_path(path, name))
    return str(path)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, tmp_path):
    toxic_ids = range(100, 400, 5)
    rows = [
        (n, generate_prose(n) + "you vile grobnak" * (n in toxic_ids))
        for n in range(100, 400)
    ]
    rows += [
        (400, generate_prose(400).upper()),
        (401, generate_prose(101)),
        (402, apply_random_edits(generate_prose(102), 1, 1)),
    ]
    data_dir = write_data_dir(
        tmp_path, [(n, None, int(n in toxic_ids)) for n in range(100, 350)]
    )
    docs = corpora.with_clashing_columns(
        corpora.make_documents(spark, rows + corpora.edge_case_rows())
    )
    expected_drops = {
        "toxicity": toxic_ids,
        "quality_rules": [0, 1, 2, 3, 4, 5, None, 400],
        "exact_dedup": [11, None, 401],
        "near_dedup": [402],
    }
    *filters, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(expected_drops)
    for name, stage in filters:
        filtered = as_work_table(stage(spark, docs, data_dir))
        before, after = Counter(docs.collect()), Counter(filtered.collect())
        assert filtered.dtypes == docs.dtypes and after <= before
        dropped = Counter(row.doc_id for row in (before - after).elements())
        assert dropped == Counter(expected_drops[name])
        docs = filtered
    first_pieces = pack(spark, docs, data_dir).filter("piece = 0").select("doc_id")
    assert Counter(first_pieces.collect()) == Counter(docs.select("doc_id").collect())


def test_quality_filter_evaluates_udf_once_without_shuffle(spark, tmp_path, capsys):
    corpus_pipeline.without_junk(
        spark, corpora.make_edge_case_documents(spark), tmp_path
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_input_yields_no_sequences_and_leaves_only_stage_outputs(spark, tmp_path):
    shared_folder = Folder(spark, get_shared_folder(spark))
    existing = set(shared_folder.names())
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).collect() == []
    outputs = sorted(
        name.split("-")[1] for name in set(shared_folder.names()) - existing
    )
    assert outputs == sorted(name for name, _ in corpus_pipeline.STAGES)
