"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from ..session import checkpoint_dir


def kept(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    This cuts the plan, so that what follows neither repeats the work nor depends on
    shuffle files of executors that may be lost. The folder stays until its owner
    clears the checkpoint folder, because the returned table reads from it.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/llm-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
