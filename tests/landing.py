"""Landing a table as several files, the way a feed lands over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seq_chunks(df: DataFrame, pieces: int) -> list[DataFrame]:
    """``df`` cut into ``pieces`` consecutive seq ranges."""
    cuts = df.approxQuantile("seq", [i / pieces for i in range(1, pieces)], 0.0)
    bounds = [None] + cuts + [None]
    chunks = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > F.lit(int(lo)))
        if hi is not None:
            cond = cond & (F.col("seq") <= F.lit(int(hi)))
        chunks.append(df.where(cond))
    return chunks


def land(chunk: DataFrame, folder: str) -> None:
    """Add one file holding ``chunk`` to the landing folder."""
    chunk.coalesce(1).write.mode("append").parquet(folder)
