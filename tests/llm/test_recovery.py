"""Test that jobs return the same rows after losing shuffle output, as on executor failure."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

import corpus_pipeline
from tests.support import assert_same_rows, collect_rows, sample_dir
from trendmart.llm import jobs


@contextmanager
def losing_shuffle_output(spark):
    """Unregister the first map output of each new shuffle once. Yield the affected shuffle ids."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    statuses = as_java(tracker.shuffleStatuses())
    lost_ids = set()
    stop_event = threading.Event()
    first_shuffle_id = spark._jsc.sc().newShuffleId()

    def remove_map_outputs():
        while not stop_event.wait(0.005):
            new_statuses = spark._jvm.java.util.TreeMap(statuses).tailMap(
                first_shuffle_id
            )
            for shuffle_id in set(new_statuses) - lost_ids:
                status = new_statuses[shuffle_id]
                if status.numAvailableMapOutputs() and (
                    output := status.mapStatuses()[0]
                ):
                    status.removeMapOutput(0, output.location())
                    tracker.incrementEpoch()
                    lost_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(remove_map_outputs)
        try:
            yield lost_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "job",
    [
        jobs.chat_checksums,
        jobs.nearest_neighbours,
        jobs.language_model_scores,
        jobs.repeated_passages,
        corpus_pipeline.run,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, job):
    data_dir = sample_dir("sf0.001")
    expected = collect_rows(job(spark, data_dir))
    with losing_shuffle_output(spark) as lost_ids:
        actual = collect_rows(job(spark, data_dir))
    assert lost_ids
    assert_same_rows(actual, expected)
