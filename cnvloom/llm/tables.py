"""Intermediate tables written to the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnvloom.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and return the written table.

    Later reads start from the files, so neither repeated use nor a lost executor
    computes ``df`` again.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, to carry them past an operator's own names."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns])


def parts_for(n_bytes: int | None, each: int) -> int:
    """Number of parts of about ``each`` bytes; odd, so that regular keys spread over them."""
    return (n_bytes or 0) // each // 2 * 2 + 1
