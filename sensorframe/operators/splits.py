"""User-level train, validation and test splits that prevent data leakage between splits."""

from collections.abc import Sequence
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    concat,
    conv,
    count_if,
    inline,
    lit,
    md5,
    row_number,
    struct,
    substring,
    when,
)

from sensorframe.operators.profiling import get_distinct_keys
from sensorframe.schemas import LONG, SPLITS, STRING, build_schema
from sensorframe.sources.scratch import materialize
from sensorframe.sources.tables import create_local_df

# A three-digit hex prefix divides the hashed keys into at most 4,096 blocks of roughly equal size.
_BLOCK_DIGITS = 3


class LeakageError(ValueError):
    """Raised when a user is assigned to more than one split."""


def _seeded_hash(key: str, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def assign_splits(
    df: DataFrame,
    key: str = "user_key",
    cutoffs: Sequence[float] = (0.7, 0.85),
    seed: int = 42,
) -> DataFrame:
    """Randomly assign each distinct key to train, val or test, returning ``key``, ``position`` and ``split``.

    Keys are ordered by a seeded hash, so the result is independent of partitioning and row order. Positions are
    computed per block, and only the block sizes are collected to the driver.
    """
    hashed_keys = materialize(
        get_distinct_keys(df, key).withColumn("_lot", _seeded_hash(key, seed)), "lots"
    )
    hashed_keys = hashed_keys.withColumn("_block", substring("_lot", 1, _BLOCK_DIGITS))
    block_sizes = dict(sorted(hashed_keys.groupBy("_block").count().collect()))
    *block_starts, total = accumulate(block_sizes.values(), initial=0)
    offsets = create_local_df(
        df.sparkSession,
        zip(block_sizes, block_starts, strict=True),
        build_schema(_block=STRING, _start=LONG),
    )

    position = col("_start") + row_number().over(
        Window.partitionBy("_block").orderBy("_lot", key)
    )
    numbered = hashed_keys.join(broadcast(offsets), "_block").select(
        key, position.alias("position")
    )
    return numbered.withColumn(
        "split",
        _split_for_position(
            col("position"), [int(total * cutoff) for cutoff in cutoffs]
        ),
    )


def hash_split(
    key: str = "user_key", cutoffs: Sequence[float] = (0.7, 0.85), seed: int = 42
) -> Column:
    """Assign a split by hashing the key. Assignments are stable as the cohort grows, but ratios are approximate."""
    return _split_for_position(
        conv(substring(_seeded_hash(key, seed), 1, 8), 16, 10).cast("long") / 16**8,
        cutoffs,
    )


def _split_for_position(position: Column, cutoffs: Sequence[float]) -> Column:
    train_cutoff, val_cutoff = cutoffs
    return (
        when(position <= train_cutoff, "train")
        .when(position <= val_cutoff, "val")
        .otherwise("test")
    )


def clean_assignment(assignment: DataFrame, key: str = "user_key") -> DataFrame:
    """Deduplicate a manually maintained assignment, dropping null keys and splits other than train, val and test."""
    return (
        assignment.filter(col(key).isNotNull() & col("split").isin(*SPLITS))
        .select(key, "split")
        .distinct()
    )


def filter_by_split(
    df: DataFrame, assignment: DataFrame, split: str, key: str = "user_key"
) -> DataFrame:
    """Return the rows whose key is assigned to ``split``, using a semi join to avoid duplicating rows."""
    return df.join(
        assignment.filter(col("split") == split).select(key), key, "left_semi"
    )


def compute_split_overlap(assignment: DataFrame, key: str = "user_key") -> DataFrame:
    """For each pair of splits, count the keys in each split and in both. Always returns three rows."""
    valid_assignment = assignment.filter(col(key).isNotNull())
    membership = valid_assignment.groupBy(key).agg(
        *[bool_or(col("split") == name).alias(name) for name in SPLITS]
    )
    pairs = [
        struct(
            lit(a).alias("split_a"),
            lit(b).alias("split_b"),
            count_if(a).alias("n_users_a"),
            count_if(b).alias("n_users_b"),
            count_if(col(a) & col(b)).alias("n_shared"),
        )
        for a, b in combinations(SPLITS, 2)
    ]
    return membership.agg(array(*pairs).alias("_pairs")).select(inline("_pairs"))


def validate_disjoint_splits(assignment: DataFrame, key: str = "user_key") -> None:
    """Raise ``LeakageError`` if any key is assigned to more than one split."""
    overlaps = (
        compute_split_overlap(assignment, key).filter(col("n_shared") > 0).collect()
    )
    if overlaps:
        raise LeakageError(
            "; ".join(
                f"{row.split_a} and {row.split_b} share {row.n_shared} users"
                for row in overlaps
            )
        )
