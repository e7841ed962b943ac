"""Fault injection helpers that simulate a job crashing at a given point."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from unittest.mock import patch

import pytest

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_at(
    owner: type, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch a method to raise instead of running if ``when(*args)`` is true, and assert that the block fails."""
    original = getattr(owner, method)

    def fail_before_call(*args: Any, **kwargs: Any) -> Any:
        if when(*args):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_before_call), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


@contextmanager
def stopped_after(owner: type, method: str) -> Iterator[None]:
    """Patch a method to raise immediately after it completes, and assert that the block fails."""
    original = getattr(owner, method)

    def fail_after_call(*args: Any, **kwargs: Any) -> None:
        original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with patch.object(owner, method, fail_after_call), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
