"""Tests for Python worker memory usage between batches."""

import os
from pathlib import Path

import numpy as np

from shelfwise.llm.batches import map_texts


def test_worker_releases_memory_after_batch(spark, settings):
    retained_arrays = []

    def measure_rss_and_fragment_heap(texts):
        rss_bytes = int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )
        # Retaining a few arrays fragments the heap so that it cannot shrink automatically.
        retained_arrays.extend([np.ones(5000) for _ in range(3000)][99::100])
        return [rss_bytes] * len(texts)

    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        texts = spark.range(0, 2, 1, 1).selectExpr("string(id) AS text")
        (rss_before,), (rss_after,) = texts.select(
            map_texts(measure_rss_and_fragment_heap, "bigint", "text")
        ).collect()
    assert rss_after - rss_before < 40 << 20
