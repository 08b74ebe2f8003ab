"""Fault injection for simulating an application crash partway through a job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from lapwise.sources.store import Store


@contextmanager
def stopping_at(table: str, after_write: bool = False):
    """Inject a failure just before or after the first commit to ``table`` and assert that the job raises it."""
    original_commit = Store._commit

    def failing_commit(store, *args):
        if not store.path.endswith(f"/{table}"):
            return original_commit(store, *args)
        if after_write:
            original_commit(store, *args)
        raise OSError("planned stop")

    with patch.object(Store, "_commit", failing_commit), pytest.raises(
        Exception, match="planned stop"
    ):
        yield
