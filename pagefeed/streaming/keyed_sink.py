"""Keyed last-write-wins tables maintained from a stream, one micro-batch at a time.

Each micro-batch is reduced to its own winner per key and written as its own part,
``<root>/<table>/batch_id=<n>``, with ``overwrite``.  A micro-batch that fails half-way and is
run again (as Structured Streaming does after a failure or a restart from the checkpoint)
rewrites exactly the same parts, so a replay never doubles a row.  A table is read by resolving
all parts with the same last-write-wins rule, so the winner of a key depends only on ``seq``,
never on batch boundaries or the order in which files arrived.

Compaction folds the parts of committed batches into a resolved base written to a new folder,
``<root>/<table>__base/through=<n>``; reads then resolve that base plus the parts written after
it, so the work of a read stops growing with the number of micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pagefeed.operators.keyed import last_write_wins
from pagefeed.schemas import PAGE_CREATIONS, TABLE_COLUMNS, TABLE_KEYS
from pagefeed.session import list_names, path_exists

BATCH_COLUMN = "batch_id"

_TYPES = {f.name: f.dataType for f in PAGE_CREATIONS.fields}
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("last_table", T.StringType()),
])


def table_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES[c]) for c in TABLE_COLUMNS[table]])


def part_path(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/{BATCH_COLUMN}={batch_id}"


def write_part(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Write one micro-batch's part of ``table``; a replay rewrites the same part."""
    df.write.mode("overwrite").parquet(part_path(root, table, batch_id))


def read_parts(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Every written part of ``name``, unresolved (one row per winner of each micro-batch)."""
    path = f"{root}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(with_batch).parquet(path).select(*schema.fieldNames())


def _base_root(root: str, table: str) -> str:
    return f"{root}/{table}__base"


def latest_base(spark: SparkSession, root: str, table: str) -> int | None:
    """The last batch folded into the newest compacted base of ``table``, if any."""
    path = _base_root(root, table)
    done = [name for name in list_names(spark, path)
            if name.startswith("through=") and path_exists(spark, f"{path}/{name}/_SUCCESS")]
    return max((int(name.split("=", 1)[1]) for name in done), default=None)


def last_committed(spark: SparkSession, checkpoint: str) -> int | None:
    """The newest micro-batch that a stream's checkpoint lists as committed, if any.

    A committed batch never runs again, and neither does any batch before it.
    """
    names = list_names(spark, f"{checkpoint}/commits")
    return max((int(name) for name in names if name.isdigit()), default=None)


def current_writes(spark: SparkSession, root: str, table: str, before: int | None = None) -> DataFrame:
    """The newest base (if any) plus every part written after it, or those of batches ``before`` one only."""
    schema = table_schema(table)
    through = latest_base(spark, root, table)
    path = f"{root}/{table}"
    if not path_exists(spark, path):
        parts = spark.createDataFrame([], schema)
    else:
        with_batch = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        parts = spark.read.schema(with_batch).parquet(path)
        if through is not None:
            parts = parts.where(parts[BATCH_COLUMN] > through)
        if before is not None:
            parts = parts.where(parts[BATCH_COLUMN] < before)
        parts = parts.select(*schema.fieldNames())
    if through is None:
        return parts
    base = spark.read.schema(schema).parquet(f"{_base_root(root, table)}/through={through}")
    return base.unionByName(parts)


def is_resolved(spark: SparkSession, root: str, table: str) -> bool:
    """Whether the current writes of ``table`` have one row per key already, as a single base or part has."""
    through = latest_base(spark, root, table)
    batches = [int(name.split("=", 1)[1]) for name in list_names(spark, f"{root}/{table}") if name.startswith(f"{BATCH_COLUMN}=")]
    later = [batch for batch in batches if through is None or batch > through]
    return len(later) + (through is not None) <= 1


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current keyed ``table``: the compacted base and later parts resolved by last write
    wins."""
    return last_write_wins(current_writes(spark, root, table), TABLE_KEYS[table],
                           TABLE_COLUMNS[table])


def compact(spark: SparkSession, root: str, table: str, checkpoint: str) -> int | None:
    """Fold the parts of all committed batches into a new resolved base; returns the last batch folded.

    The base is written to a folder of its own and becomes visible only once complete (its
    ``_SUCCESS`` marker), so a compaction that fails half-way leaves reads unchanged.  Run it
    between micro-batches or alongside the stream: a part that its batch may still write again
    stays outside the base, as ``checkpoint``, that of the stream, does not list the batch yet.
    """
    path = f"{root}/{table}"
    committed = last_committed(spark, checkpoint)
    if committed is None or not path_exists(spark, path):
        return latest_base(spark, root, table)
    schema = table_schema(table)
    with_batch = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    parts = spark.read.schema(with_batch).parquet(path)
    newest = parts.where(parts[BATCH_COLUMN] <= committed).agg({BATCH_COLUMN: "max"}).first()[0]
    previous = latest_base(spark, root, table)
    if newest is None or (previous is not None and newest <= previous):
        return previous
    upto = parts.where(parts[BATCH_COLUMN] <= newest)
    if previous is not None:
        upto = upto.where(upto[BATCH_COLUMN] > previous)
    upto = upto.select(*schema.fieldNames())
    if previous is not None:
        base = spark.read.schema(schema).parquet(f"{_base_root(root, table)}/through={previous}")
        writes = base.unionByName(upto)
    else:
        writes = upto
    (last_write_wins(writes, TABLE_KEYS[table], TABLE_COLUMNS[table])
     .write.mode("overwrite").parquet(f"{_base_root(root, table)}/through={newest}"))
    return newest


def read_quarantine(spark: SparkSession, root: str, name: str = "rejected") -> DataFrame:
    """Quarantined lines; a line is kept once even if its batch was written twice."""
    return read_parts(spark, root, name, QUARANTINE_SCHEMA).dropDuplicates(["seq"])
