"""Cache large Column expressions, since building each node takes several JVM calls."""

import functools
from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder, keyed by its arguments and the active SparkContext."""
    cached_build = functools.lru_cache(lambda _context, *args: build(*args))

    @functools.wraps(build)
    def wrapper(*args: object) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
