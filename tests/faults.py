"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch


class InjectedFailure(Exception):
    """A simulated failure injected by a test."""


@contextmanager
def crash_in(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Temporarily patch a function to raise `InjectedFailure` instead of running if `when(*args)` is true."""
    original = getattr(owner, name)

    def wrapper(*args, **kwargs):
        if when(*args):
            raise InjectedFailure(name)
        return original(*args, **kwargs)

    with patch.object(owner, name, wrapper):
        yield
