"""Skew-safe running sums and joins that distribute hot keys across the cluster."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from sensorframe.functions.columns import ColumnOrName, to_column
from sensorframe.session import get_max_group_rows, get_shuffle_partitions


def get_max_and_total_row_counts(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the largest group's row count and the total row count. Runs one pre-aggregated count over ``keys``."""
    group_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    max_count, total_count = group_counts.agg(F.max("_rows"), F.sum("_rows")).first()
    return max_count or 0, total_count or 0


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    block: ColumnOrName,
    order: Sequence[ColumnOrName],
    values: dict[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add each value's running sum within its group, and the group total as ``<name>_total``.

    A window partitioned only on ``by`` would process a whole group in one task. Instead, ``block`` splits each group
    into consecutive blocks in ascending order, and ``order`` sorts the rows within a block. Each block is summed
    independently and then offset by the totals of the preceding blocks, so the group-level window sees only one row
    per block. Blocks are distributed over ``num_partitions`` partitions if given; otherwise session settings apply.
    """
    blocks = df.withColumn("_piece", struct(*by, to_column(block).alias("_block")))
    block_totals = blocks.groupBy("_piece").agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )

    group_window = Window.partitionBy(*[col("_piece")[name] for name in by]).orderBy(
        "_piece._block"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = block_totals.select(
        "_piece",
        struct(
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
                for name in values
            ]
        ).alias("_lift"),
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in values],
    )

    block_window = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: col("_lift")[name] + F.sum(value).over(block_window)
        for name, value in values.items()
    }
    blocks = blocks.repartition(num_partitions, "_piece") if num_partitions else blocks
    # Force a shuffle hash join: by file size, well-compressed input can look smaller than the offsets and be broadcast.
    return (
        blocks.join(offsets.hint("shuffle_hash"), "_piece")
        .withColumns(sums)
        .drop("_piece", "_lift")
    )


def shuffled_running_sums(
    df: DataFrame,
    by: Sequence[str],
    id_cols: Sequence[str],
    seed: int,
    values: dict[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute ``running_sums`` in a pseudorandom order that depends only on ``seed`` and ``id_cols``.

    Summing a literal 1 gives each row's number within its group in that order.
    """
    row_hash = xxhash64(lit(seed), *id_cols)
    block_bits = (
        4 * (num_partitions or get_shuffle_partitions(df.sparkSession))
    ).bit_length()
    return running_sums(
        df,
        by,
        shiftright(row_hash, 64 - block_bits),
        [row_hash, *id_cols],
        values,
        num_partitions,
    )


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Number identical rows from 1 to make every row unique. Large groups of duplicates are regenerated in chunks."""
    spark = df.sparkSession
    chunk_size = get_max_group_rows(spark)
    n_copies = col("_copies")
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    chunks = counts.withColumn(
        "_first", explode(sequence(lit(1), n_copies, lit(chunk_size)))
    )
    skewed_chunks = chunks.filter(n_copies > chunk_size).repartition(
        get_shuffle_partitions(spark), *df.columns, "_first"
    )
    row_numbers = sequence("_first", least(col("_first") + (chunk_size - 1), n_copies))
    return (
        chunks.filter(n_copies <= chunk_size)
        .unionByName(skewed_chunks)
        .select(*df.columns, explode(row_numbers).alias(output_col))
    )


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_rows_per_key: int = 1
) -> DataFrame:
    """Left join two DataFrames, salting the join key if the right side is skewed.

    Adaptive query execution only splits skewed partitions on the left side of a left join. If any key's matches would
    exceed the group row limit, the right rows are salted with a content hash and each left row is replicated to only
    the salt values that exist for its key.
    """
    spark, on = left.sparkSession, list(on)
    right = right.dropna(subset=on)
    max_right_rows_per_key, _ = get_max_and_total_row_counts(right, on)
    if max_right_rows_per_key * left_rows_per_key <= get_max_group_rows(spark):
        return left.join(right, on, "left")
    num_salts = get_shuffle_partitions(spark)
    salted_right = right.withColumn(
        "_salt", pmod(xxhash64(*map(to_column, right.columns)), lit(num_salts))
    )
    salted_left = left.join(
        salted_right.select(*on, "_salt").distinct(), on, "left"
    ).repartition(num_salts, *on, "_salt")
    return salted_left.join(salted_right, [*on, "_salt"], "left").drop("_salt")
