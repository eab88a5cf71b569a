"""Salted joins for keys that hold a large share of the rows.

A variant carried by a third of the cohort sends a third of all calls to one
shuffle partition in a plain join on the variant key. Here the per-key row
counts, which the unique-variant table already has, pick out the hot keys; each
hot key's row on the small side is copied to ``ceil(n / rows_per_salt)`` salts
and its big-side rows are spread over those salts by a hash of the row. Only
keys with at least ``rows_per_salt`` rows are hot, and of those only the
``MAX_HOT_KEYS`` largest: any other key holds less than a thousandth of all rows.
That fixed bound is what makes broadcasting the hot-key table safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 200_000
MAX_HOT_KEYS = 1000


def hot_keys(counts: DataFrame, keys: list[str], count_col: str,
             rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Keys with at least ``rows_per_salt`` big-side rows and their salt count."""
    return (counts.filter(F.col(count_col) >= rows_per_salt)
            .orderBy(F.desc(count_col), *keys).limit(MAX_HOT_KEYS)
            .select(*keys, F.ceil(F.col(count_col) / F.lit(rows_per_salt)).cast("int").alias("_salts")))


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], counts: DataFrame,
                count_col: str, how: str = "left",
                rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """``big.join(small, keys, how)`` with hot keys spread over several partitions.

    ``counts`` gives the number of big-side rows per key. Every small-side row of
    a hot key is copied to each of its salts and every big-side row goes to one
    salt, so each pair still meets exactly once. ``how`` is ``"inner"`` or ``"left"``.
    """
    hot = F.broadcast(hot_keys(counts, keys, count_col, rows_per_salt))
    # A hash of the row, not a random draw: a task that runs again after a lost
    # executor must send every row to the same salt, whatever order it reads them in.
    draw = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in big.columns]), F.col("_salts"))
    b = (big.join(hot, on=keys, how="left")
         .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(draw).cast("int"))
         .drop("_salts"))
    s = (small.join(hot, on=keys, how="left")
         .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
         .drop("_salts"))
    return b.join(s, on=keys + ["_salt"], how=how).drop("_salt")
