"""Tests for the pipeline on injected bad records, and for every job on empty tables. The documents are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm.__main__ import discover_corpus_jobs
from shelfwise.plans.scratch import stage
from tests.llm.corpus import prose, table

JOBS = [corpus_pipeline.run, *discover_corpus_jobs().values()]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(17)
    texts = {n: prose(rng, 80) + "\nall rights reserved" for n in range(40)}
    toxic_texts = {
        100 + n: f"{prose(rng, 40)} blistoid {prose(rng, 20)} blistoid"
        for n in range(10)
    }
    item = prose(rng, 30, "ul")
    injected_texts = {
        110: f"{prose(rng, 40)} bl1st0id and b l i s t o i d",
        200: texts[1],
        201: texts[2].replace(" ", "\n", 40).replace("\n", " ", 39),
        300: f"{prose(rng, 50)} {item} {prose(rng, 50)}",
    }
    edge_case_rows = [
        (400, None),
        (401, ""),
        (None, prose(rng, 30)),
        (402, prose(rng, 30_000)),
        (3, texts[3]),
    ]
    docs = table(
        spark, [*(texts | toxic_texts | injected_texts).items(), *edge_case_rows]
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    labels = [(n, int(n in toxic_texts)) for n in texts | toxic_texts]
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, [(1, item)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    remaining_ids = [row.doc_id for row in docs.collect()]
    removed_ids_by_stage = [[*toxic_texts, 110], [200], [201, 3], [300]]
    for (_, run_stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage
    ):
        input_docs, docs = docs, stage(run_stage(spark, docs, str(tmp_path))).rows
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert sorted(str(row.doc_id) for row in docs.collect()) == sorted(
            map(str, remaining_ids)
        )
        assert docs.dtypes == input_docs.dtypes
    assert [
        row.doc_id for row in docs.filter(F.col("text").contains("rights")).collect()
    ] == [0]
    assert docs.filter(F.col("n_chars") != F.length("text")).isEmpty()
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    } == set(remaining_ids)


def test_all_jobs_handle_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "pages", "labels", "benchmark", "conversations"):
        pq.write_table(
            pq.read_schema(Path(sample_dir, f"{name}.parquet")).empty_table(),
            tmp_path / f"{name}.parquet",
        )
    with ThreadPoolExecutor(6) as pool:
        assert list(
            pool.map(lambda job: job(spark, str(tmp_path)).collect(), JOBS)
        ) == [[]] * len(JOBS)
