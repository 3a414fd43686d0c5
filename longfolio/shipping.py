"""Pickle executor-side Python code by value so that it is serialized with each task.

Executors then need this package's dependencies, but not the package itself.
"""

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_module_by_value(module_name: str) -> None:
    """Register a module's functions and classes to be pickled by value instead of by reference."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_with_code(value: object) -> Broadcast:
    """Broadcast an object from a registered module together with its class definition.

    A regular broadcast pickles the class by reference only.
    """
    return SparkSession.active().sparkContext.broadcast(_PickleByValueWrapper(value))


class _PickleByValueWrapper:
    """Wrapper that serializes its value with cloudpickle and unpickles as that value."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
