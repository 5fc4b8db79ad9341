"""Fault injection helpers for interrupting a job between writing and committing its output."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from wordfall.sources.file_system import Folder
from wordfall.sources.store import TableStore


@contextmanager
def fail_at_commit(number, once_visible=False):
    """Inject and expect a failure before the `number`-th commit, or after it if `once_visible`."""
    original_commit = TableStore.commit
    commit_counter = count(1)

    @contextmanager
    def patched_commit(store, **metadata):
        should_fail = next(commit_counter) == number
        with original_commit(store, **metadata):
            yield
            if should_fail and not once_visible:
                raise InterruptedError("stopped by the test")
        if should_fail:
            raise InterruptedError("stopped by the test")

    with patch.object(TableStore, "commit", patched_commit), pytest.raises(
        Exception, match="by the test"
    ):
        yield


@contextmanager
def fail_at_rename(number):
    """Inject and expect a failure just before the `number`-th rename publishes its output."""
    original_rename = Folder.rename
    rename_counter = count(1)

    def patched_rename(*args):
        if next(rename_counter) == number:
            raise InterruptedError("stopped by the test")
        original_rename(*args)

    with patch.object(Folder, "rename", patched_rename), pytest.raises(
        InterruptedError
    ):
        yield
