"""Fault injection helpers that simulate a job crashing at a chosen step."""

import itertools
from unittest import mock

from pyspark import TaskContext


class InjectedFailure(Exception):
    """A failure raised deliberately by a test."""


def inject_failure(target, name, calls_allowed=0, after_call=False):
    """Patch function `name` of a module or class to fail after `calls_allowed` calls.

    Returns a context manager. With `after_call`, the original function runs before the failure.
    """
    original = getattr(target, name)
    call_counter = itertools.count()

    def wrapper(*args, **kwargs):
        if next(call_counter) < calls_allowed:
            return original(*args, **kwargs)
        if after_call:
            original(*args, **kwargs)
        raise InjectedFailure(name)

    return mock.patch.object(target, name, wrapper)


def fail_first_task_attempt(df):
    """Make each task fail on its first attempt after emitting all rows; retries succeed."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)
