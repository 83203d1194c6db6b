"""Fault injection for simulating a job crash at a chosen point."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def stopped_at(owner, name, after=False):
    """Patch ``owner.name`` to raise an error and assert that the block fails with it.

    If ``after`` is true, the original callable runs before the error is raised.
    """
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
