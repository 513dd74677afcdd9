"""Fault injection helpers for testing job recovery."""

import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest

from martwright.sources.tables import Table

SIMULATED_FAILURE_MESSAGE = "simulated stop"


@contextmanager
def stop_while_overwriting(table: Table):
    """Simulate a failure mid-overwrite, after the old partitions are deleted but before the new ones are written."""
    original_overwrite = Table.overwrite_partitions

    def delete_partitions_and_fail(self: Table, df, *args) -> None:
        if self.path != table.path:
            return original_overwrite(self, df, *args)
        for partition in self.partitions_of(df) & self.partitions():
            shutil.rmtree(Path(self.path, f"{self.partitioning.name}={partition}"))
        raise RuntimeError(SIMULATED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=SIMULATED_FAILURE_MESSAGE
    ):
        patch.setattr(Table, "overwrite_partitions", delete_partitions_and_fail)
        yield


@contextmanager
def stop_after(method: str, table: Table, message: str = SIMULATED_FAILURE_MESSAGE):
    """Simulate a failure immediately after ``method`` completes on the given table."""
    original_method = getattr(Table, method)

    def call_and_fail(self: Table, *args, **kwargs):
        result = original_method(self, *args, **kwargs)
        if self.path == table.path:
            raise RuntimeError(SIMULATED_FAILURE_MESSAGE)
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match=message):
        patch.setattr(Table, method, call_and_fail)
        yield
