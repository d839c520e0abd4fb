"""Fault injection helpers for tests."""

from itertools import count


def fail_once(monkeypatch, target, name: str, after: bool = False) -> None:
    """Patch a function to raise on its next call, running the original first if ``after``."""
    original = getattr(target, name)
    call_counter = count()

    def fail_first_call(*args, **kwargs):
        if next(call_counter):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise ConnectionError("a failure made up for the test")

    monkeypatch.setattr(target, name, fail_first_call)
