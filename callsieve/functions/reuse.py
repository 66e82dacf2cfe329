"""Memoization for column expressions that are expensive to build."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext


def built_once(build: Callable) -> Callable:
    """Memoize ``build`` per SparkContext and set of arguments.

    Each step in building an expression is a JVM call. The cleaning rules need hundreds, which a
    streaming job would repeat for every micro-batch. Columns are immutable and hold no data, so
    they can be shared for the lifetime of the SparkContext.
    """

    @lru_cache(maxsize=64)
    def cached_build(context: SparkContext, *args, **kwargs):
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs):
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
