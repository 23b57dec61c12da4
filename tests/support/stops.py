"""Fault injection for simulating a job crash at a chosen point."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopping_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Patch `owner.method` to raise on its `call`th invocation and assert that the block fails with that error."""
    original_method = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise InterruptedError("stopped by the test")
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield
