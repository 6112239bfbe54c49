"""Helpers that reduce the overhead of running Python functions across many short Spark jobs."""

import gc
import pickle
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark import cloudpickle

# GC freeze threshold: more objects than a task creates, but fewer than importing pandas and Arrow.
_MANY_OBJECTS = 20_000


def pre_pickle(function: Callable) -> Callable:
    """Wrap a function so that it and its dependencies are pickled once instead of for every job."""
    return partial(_call_pickled, cloudpickle.dumps(function))


def _call_pickled(pickled: bytes, *args: Any, **kwargs: Any) -> Any:
    # A reused worker runs a full garbage collection after every task, which can take as long as a
    # short task itself. The collector skips frozen objects, here mostly the imported libraries.
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.collect()
        gc.freeze()
    return pickle.loads(pickled)(*args, **kwargs)
