"""Fault injection for simulating job failures at commit time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from spotledger.storage.warehouse import Snapshot, Table


@contextmanager
def stop_at_commit(table: Table, just_after: bool = False) -> Iterator[None]:
    """Inject a failure when the block commits ``table`` and assert that it is raised.

    The failure occurs between the write and the commit, or after the commit if ``just_after``.
    """
    original_commit = Snapshot.commit

    def failing_commit(snapshot: Snapshot) -> Snapshot:
        if snapshot.table is not table:
            return original_commit(snapshot)
        if just_after:
            original_commit(snapshot)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(Snapshot, "commit", failing_commit)
        yield
