"""Materialising intermediate tables, and broadcasting small ones behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir

# Largest row count that a lookup table may have and still be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute the table once into the shared checkpoint folder and cut its lineage.

    Checkpoint files live in the folder named by ``spark.checkpoint.dir``, so a lost
    executor does not force the table, and the keys numbered in it, to be recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class SmallTable:
    """A materialised table together with its row count.

    ``stored=True`` marks a table already read from files, which needs no checkpoint.
    """

    def __init__(self, df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, stored: bool = False):
        self.df = df if stored else materialize(df)
        self.rows = self.df.count()
        self.max_rows = max_rows

    @property
    def small(self) -> bool:
        return self.rows <= self.max_rows

    def for_join(self) -> DataFrame:
        """The table, hinted for broadcast when its size allows it."""
        return F.broadcast(self.df) if self.small else self.df
