"""Fault injection for simulating a crash partway through a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest

MESSAGE = "stopped for the test"


@contextmanager
def stop_at(
    owner: object,
    method: str,
    call: int = 1,
    after: bool = False,
    only_if: Callable = lambda *_: True,
) -> Iterator[None]:
    """Patch `method` to raise on call number `call`, and expect the block to fail with that error.

    The error replaces the original call, or follows it if `after` is true.
    Only calls whose positional arguments satisfy `only_if` are counted.
    """
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if not only_if(*args) or next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InterruptedError(MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match=MESSAGE):
        patch.setattr(owner, method, inject_failure)
        yield
