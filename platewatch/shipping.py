"""Serialization of this package's code and objects for executors that do not have it installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

import platewatch


def register_pickle_by_value() -> None:
    """Register this package for pickling by value, so its functions ship with each task."""
    cloudpickle.register_pickle_by_value(platewatch)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definitions."""
    register_pickle_by_value()
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(value)))


class _PickledByValue:
    """Wrapper that unpickles to its payload. Spark would otherwise pickle classes by reference."""

    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
