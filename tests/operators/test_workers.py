"""Tests for pre-pickling functions that are sent to executors repeatedly."""

import gc
import operator
from functools import partial

from dockpulse.operators.workers import pre_pickle


def test_function_is_pickled_once_across_jobs(spark):
    pickle_calls = []

    class PickleSpy:
        def __reduce__(self):
            pickle_calls.append(self)
            return int, (10,)

    add_ten = pre_pickle(partial(operator.add, PickleSpy()))
    rdd = spark.sparkContext.parallelize([1, 2], 2)
    assert [rdd.map(add_ten).collect() for _ in range(3)] == [[11, 12]] * 3
    assert len(pickle_calls) == 1


def test_worker_libraries_are_excluded_from_garbage_collection(spark):
    get_gc_counts = pre_pickle(lambda _: (len(gc.get_objects()), gc.get_freeze_count()))
    [(tracked_count, frozen_count)] = (
        spark.sparkContext.parallelize([0], 1).map(get_gc_counts).collect()
    )
    assert tracked_count < frozen_count
