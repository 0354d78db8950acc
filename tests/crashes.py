"""Fault injection for streaming recovery tests."""

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom import Warehouse
from ledgerloom.sources.warehouse import CommitMarker


def crash_in_second_batch(run_stream: Callable[[], object], after_commit: bool) -> None:
    """Run a stream until its second micro-batch is staged, then fail just before or just after the commit."""
    original_commit = Warehouse.commit

    def failing_commit(warehouse: Warehouse, changes) -> None:
        markers = (change for change in changes if isinstance(change, CommitMarker))
        if not any(
            marker.name.startswith("stream:") and marker.value == 1
            for marker in markers
        ):
            return original_commit(warehouse, changes)
        staged_changes = warehouse.stage(changes)
        if after_commit:
            original_commit(warehouse, staged_changes)
        raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Warehouse, "commit", failing_commit)
        run_stream()
