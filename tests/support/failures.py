"""Fault injection for failing a job at a specific point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopping(owner: object, method: str, after: bool = False) -> Iterator[None]:
    """Patch ``owner.method`` to raise and assert that the block fails with the injected error.

    If ``after`` is true, the original method runs before the error is raised.
    """
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, inject_failure)
        yield
