"""Fault injection for crashing a job in the middle of a batch."""

import pytest
from pyspark.errors import StreamingQueryException

from lendgauge.sources.incremental import BatchLog


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_on_write(monkeypatch, run_job, table_name, after_writing):
    """Call ``run_job`` and crash it just before or after its first write to ``table_name``."""
    original_append = BatchLog.append

    def failing_append(log, batch_id, batch_df):
        if after_writing or not log.path.endswith(table_name):
            original_append(log, batch_id, batch_df)
        if log.path.endswith(table_name):
            raise SimulatedCrash("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(BatchLog, "append", failing_append)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="power cut"
        ):
            run_job()
