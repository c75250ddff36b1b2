"""Memoization for frequently used expressions, which can take hundreds of JVM calls to build."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, wraps
from threading import RLock
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")

_build_lock = RLock()


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize ``build`` per SparkContext, since a Column is only valid while its JVM is alive."""

    @cache
    def build_for_context(_context: SparkContext, *args, **kwargs) -> T:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs) -> T:
        with _build_lock:
            return build_for_context(
                SparkContext._active_spark_context, *args, **kwargs
            )

    return wrapper
