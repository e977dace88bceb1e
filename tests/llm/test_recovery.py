"""Jobs that assign row numbers or write files in tasks must be idempotent under stage retries."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from tests.llm.support import NO_COALESCE_CONF, documents, generate_text
from tests.support import to_multiset, make_df
from tierlake.llm import queries
from tierlake.session import temporary_settings


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output once per job.

    Yields the set of ids of the stages that were retried.
    """
    sc = spark.sparkContext
    stop_event = Event()
    retried_stages = set()
    status_tracker = sc.statusTracker()
    spark_env = sc._jsc.sc().env()

    def inject_faults():
        faulted_jobs = set()
        while not stop_event.wait(0.005):
            if new_jobs := set(status_tracker.getActiveJobsIds()) - faulted_jobs:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                faulted_jobs |= new_jobs
            stages = filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            )
            retried_stages.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield retried_stages
        finally:
            stop_event.set()
    future.result()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("recovery")
    rows = [
        (n, f"{generate_text(n % 40, 150)} {generate_text(n % 80, 2)}")
        for n in range(160)
    ]
    documents(spark, rows).repartition(3).write.parquet(f"{tmp_dir}/documents.parquet")
    pages_df = make_df(
        spark, "page_id long, html string, url string", [(*row, None) for row in rows]
    )
    pages_df.repartition(3).write.parquet(f"{tmp_dir}/pages.parquet")
    return str(tmp_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_tokens,
        queries.archived_pages,
        queries.exact_duplicates,
        queries.repeated_passages,
        queries.near_duplicates,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, query):
    expected = to_multiset(query(spark, data_dir))
    # Use more partitions than cores so that some tasks start after the shuffle output is lost.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism + 2)
    }
    with temporary_settings(
        spark, NO_COALESCE_CONF | shuffle_conf
    ), losing_shuffle_output(spark) as retried_stages:
        # A short job may finish before the fault affects it, so rerun until a stage is retried.
        for _ in range(10):
            assert to_multiset(query(spark, data_dir)) == expected
            if retried_stages:
                break
    assert retried_stages
