"""Cutting lineage with files that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulkpi.session import checkpoint_root


def saved(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the session's shared checkpoint folder and return what was written.

    Steps that read a frame several times, or iterate over it, start from here,
    so a lost executor costs the work since the last call and no more.
    """
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint()
