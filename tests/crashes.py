"""Fault injection helpers that simulate a node failure at a chosen step of a write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from tapeline.sources.storage import Storage


class Crash(Exception):
    """An injected failure."""


@contextmanager
def crash_before(marker: str, spared: int = 0) -> Iterator[None]:
    """Fail renames to paths containing ``marker`` and assert that the block raises.

    The first ``spared`` matching renames succeed.
    """
    original_rename = Storage.rename
    match_counter = count()

    def failing_rename(storage: Storage, source: str, target: str) -> None:
        if marker in target and next(match_counter) >= spared:
            raise Crash("made-up crash")
        original_rename(storage, source, target)

    with patch.object(Storage, "rename", failing_rename):
        with pytest.raises(Exception, match="made-up crash"):
            yield


def crash_before_batch_commit():
    """Inject and expect a failure after a stage writes its batch but before it commits."""
    return crash_before("/history/")
