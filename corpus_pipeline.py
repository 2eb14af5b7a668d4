"""Corpus pipeline: filter toxic, duplicate and contaminated documents, then pack the rest into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns, regardless of their names.
Empty input produces empty output. Null and empty texts pass every filter and are packed as a single EOS
token. Rows with null or duplicate ids are distinguished by text, and exact duplicate rows are deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, jaccard_join, line_dedup, queries, toxicity
from shelfwise.plans.scratch import new_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic after deobfuscation."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines in the corpus, and drop documents with no lines left."""
    deduped_df = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per chunk with its token ids."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed to the shared scratch directory, so losing an executor recomputes
    only part of one stage. A stage's intermediate data is deleted as soon as its output is written.
    """
    docs = queries.table(spark, sf_dir, "documents")
    previous_dir = None
    for stage_name, stage_fn in STAGES:
        output_dir = new_folder(spark, stage_name)
        with scratch_scope(spark):
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(output_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result_df.schema).parquet(output_dir.path)
        previous_dir = output_dir
    return docs
