"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full hash.

Each step looks only at rows that the step before could not tell apart, so a full hash is taken
only of texts that share both their length and their beginning with another text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefeed.llm.storage import written

#: Characters that don't count when texts are compared.
BLANKS = " \t\n\x0b\x0c\r"

#: Characters of the normalised text in the prefix hash.
PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """The text without blanks; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     carried: dict[str, Column] | None = None) -> DataFrame:
    """Group of equal texts of every row: ``id, keep_id, group_size, kept``, and ``carried`` columns.

    Texts are equal when they are identical without blanks.  The row with the most characters in
    its original text stays, then the smallest id (null last).  Null, empty and blank texts are
    equal to each other.  Rows that repeat both id and text are each returned; of a repeated winner all
    copies are marked as kept.  ``carried`` names expressions over the input to return as well.

    Rows are counted before they are shuffled, and counts are written before rows are joined to them, so that
    a very common length or text can be split over tasks.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    carried = carried or {}
    rows = (docs.withColumns({f"_c_{name}": value for name, value in carried.items()})
            .select(F.col(id_column).alias("_id"), F.length(text).alias("_chars"),
                    normalised(F.col(text_column)).alias("_text"), *[f"_c_{name}" for name in carried]))
    prefix = F.xxhash64(F.substring("_text", 1, PREFIX_CHARS))
    slim = written(rows.withColumns({"_length": F.length("_text"), "_prefix": prefix}).drop("_text"), "text-keys")

    counts = written(slim.groupBy("_length", "_prefix").agg(F.count("*").alias("n")), "prefix-counts")
    lengths = counts.groupBy("_length").agg(F.sum("n").alias("rows")).where("rows > 1").drop("rows")
    shared = written(counts.join(lengths, "_length", "left_semi").where("n > 1").drop("n"), "shared-prefixes")
    alone = slim.join(shared, ["_length", "_prefix"], "left_anti").withColumns(
        {"_keep": F.col("_id"), "_size": F.lit(1).cast("long"), "_kept": F.lit(True)})

    full = written(rows.withColumns({"_length": F.length("_text"), "_prefix": prefix})
                   .join(shared, ["_length", "_prefix"], "left_semi")
                   .withColumn("_hash", F.sha2("_text", 256)).drop("_text"), "full-hashes")
    best = F.struct(F.col("_chars"), F.col("_id").isNotNull().alias("named"), (-F.col("_id")).alias("id"))
    groups = written(full.groupBy("_hash").agg(F.count("*").alias("_size"), F.max(best).alias("_best")), "equal-texts")
    grouped = full.join(groups, "_hash").withColumns({
        "_keep": -F.col("_best.id"),
        "_kept": F.col("_id").eqNullSafe(-F.col("_best.id")) & (F.col("_chars") == F.col("_best._chars"))})

    names = ["_id", "_keep", "_size", "_kept", *[f"_c_{name}" for name in carried]]
    return alone.select(names).union(grouped.select(names)).toDF(
        id_column, "keep_id", "group_size", "kept", *carried)
