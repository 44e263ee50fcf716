"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first four only filter rows and preserve all input columns. Null text is treated as empty, text is
never truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwatch.llm import queries
from millwatch.llm.exact_dedup import drop_exact_duplicates
from millwatch.llm.frames import filter_by_derived
from millwatch.llm.near_dedup import drop_near_duplicates
from millwatch.llm.quality_rules import apply_rules
from millwatch.llm.toxicity import fit_toxicity, score_toxicity
from millwatch.sources.tables import write_table
from millwatch.workspace import freeing_work_tables, new_work_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a text-only model trained on the labels in ``sf_dir``.

    Empty texts are kept, and duplicate rows are kept or dropped together. If there are no labels,
    all rows are kept.
    """
    model = fit_toxicity(docs, queries.training_labels(spark, sf_dir))
    is_non_toxic = col("toxicity") < queries.TOXICITY_THRESHOLD
    return filter_by_derived(docs, partial(score_toxicity, model=model), is_non_toxic)


def without_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule.

    Empty texts are dropped, and duplicate rows are kept or dropped together.
    """
    return filter_by_derived(docs, apply_rules, col("kept"))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are clustered at 80% similarity of five-word shingles. Rows with a null id or no
    words are kept, and rows with the same id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each chunk in 4096-token sequences. Duplicate rows are included."""
    return queries.packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", without_junk),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet.

    Outputs go to work folders named after their stages. A stage's intermediate tables, such as
    sketches and shingle sets, are released as soon as it finishes.
    """
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with freeing_work_tables():
            docs = write_table(stage(spark, docs, sf_dir), new_work_folder(spark, name))
    return docs
