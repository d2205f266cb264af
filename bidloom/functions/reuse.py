"""Memoisation of large column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoise an expression builder by its arguments, since building an expression takes thousands of JVM calls.

    A ``Column`` is a handle to a JVM object, so the cache key includes the ``SparkContext`` that built it.
    """

    @lru_cache(maxsize=32)
    def cached_build(context: SparkContext, *args, **kwargs) -> Column:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
