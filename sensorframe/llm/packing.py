"""Bin packing of items into fixed-capacity sequences: Martello-Toth reduction, then best-fit decreasing.

Items of equal size are interchangeable, so a size histogram with at most ``capacity`` entries describes the whole
problem. Both steps run on that histogram and return patterns with repeat counts. Spark then ranks the items of each
size and assigns them to pattern slots. The result is a single global packing with no waste at partition boundaries,
and the data collected to the driver is bounded regardless of input size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from sensorframe.functions.columns import to_column
from sensorframe.llm.documents import expand_struct, row_to_struct
from sensorframe.llm.runtime import stored
from sensorframe.operators.skew import number_duplicates, shuffled_running_sums
from sensorframe.sources.tables import create_local_df

_PLACEMENT_SCHEMA = "size long, first_rank long, n_items long, per_sequence long, first_sequence long, first_offset long"


class PackingPattern(NamedTuple):
    """A sequence layout, given as item counts by size, repeated ``n_sequences`` times."""

    items: Counter[int]
    n_sequences: int


def pack_items(
    df: DataFrame, size_col: str = "length", capacity: int = 2048
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` so that no sequence has gaps or exceeds ``capacity``.

    Existing columns with those names are replaced and all others pass through. Duplicate rows are separate items.
    Items of equal size are assigned in an order that depends only on their content. Empty input gives empty output.
    Raises ``ValueError`` if a size is null or not between 1 and ``capacity``.
    """
    spark = df.sparkSession
    sized_df = df.select(
        to_column(size_col).cast("long").alias("size"), row_to_struct(df).alias("item")
    )
    # Number the duplicates so that a heavily repeated row can be spread across tasks.
    sized_df = stored(number_duplicates(stored(sized_df, "items"), "copy"), "items")
    valid_size = when(col("size").between(1, capacity), col("size"))
    size_counts = dict(sized_df.groupBy(valid_size).count().collect())
    if None in size_counts:
        raise ValueError(
            f"{size_counts[None]} items have no {size_col} between 1 and {capacity}"
        )

    fixed_patterns, remaining = fix_dominant_sets(size_counts, capacity)
    # Each size adds a bounded number of patterns, so the size of this table depends only on the capacity.
    placements_df = create_local_df(
        spark,
        _places(fixed_patterns + best_fit_decreasing(remaining, capacity)),
        StructType.fromDDL(_PLACEMENT_SCHEMA),
    )

    ranked_df = shuffled_running_sums(
        sized_df, ["size"], ["item", "copy"], 0, {"rank": lit(1)}
    )
    joined_df = ranked_df.join(broadcast(placements_df), "size").withColumn(
        "turn", col("rank") - 1 - col("first_rank")
    )
    placement_cols = {
        "sequence_id": expr("first_sequence + turn div per_sequence"),
        "offset": expr("first_offset + turn % per_sequence * size"),
    }
    return expand_struct(
        joined_df.filter("turn >= 0 AND turn < n_items"), "item", placement_cols
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` output into one row per sequence, with ``ids`` and piece ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "ids")))
    ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return packed_df.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )


def fix_dominant_sets(
    size_counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], Counter[int]]:
    """Return the sets of up to three items that provably belong to an optimal packing, and the remaining counts.

    Set A dominates set B if B can be partitioned into subsets that each fit in place of one item of A. Removing
    items only removes alternatives, so a dominant set is repeated as many times as the remaining items allow.
    """
    remaining = +Counter(size_counts)
    fixed_patterns = []
    sizes = sorted(remaining)
    changed = True
    while changed:
        changed = False
        for size in sizes[::-1]:
            while remaining[size] and (
                dominant_set := _find_dominant_set(size, remaining, sizes, capacity)
            ):
                n_sequences = min(
                    remaining[item_size] // n for item_size, n in dominant_set.items()
                )
                fixed_patterns.append(PackingPattern(dominant_set, n_sequences))
                remaining.subtract(
                    {
                        item_size: n * n_sequences
                        for item_size, n in dominant_set.items()
                    }
                )
                sizes = [item_size for item_size in sizes if remaining[item_size]]
                changed = True
    return fixed_patterns, +remaining


def _find_dominant_set(
    size: int, remaining: Counter[int], sizes: list[int], capacity: int
) -> Counter[int] | None:
    """Return the set that dominates all others with an item of ``size``, if the Martello-Toth criteria find one."""

    def find_largest_fit(max_size: int, *reserved: int) -> int:
        candidates = (
            sizes[index] for index in reversed(range(bisect_right(sizes, max_size)))
        )
        return next(
            (
                candidate
                for candidate in candidates
                if remaining[candidate] > reserved.count(candidate)
            ),
            0,
        )

    free_space = capacity - size
    first = find_largest_fit(free_space, size)
    second = find_largest_fit(free_space - first, size, first)
    if first not in (0, free_space):
        smallest = [
            other
            for other in sizes[:4]
            for _ in range(min(3, remaining[other] - (other == size)))
        ][:3]
        if len(smallest) == 3 and sum(smallest) <= free_space:
            return None
        # At most two more items fit. A pair is dominated if it fits in place of ``first``, or if its smaller item
        # fits in place of ``second``.
        for smaller in sizes[
            bisect_right(sizes, second) : bisect_right(sizes, free_space // 2)
        ]:
            larger = find_largest_fit(free_space - smaller, size, smaller)
            if (
                remaining[smaller] > (smaller == size)
                and larger >= smaller
                and smaller + larger > first
            ):
                return None
    return Counter(filter(None, (size, first, second)))


def best_fit_decreasing(
    size_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each item, largest first, to the fullest sequence it fits in. Identical sequences are updated in bulk."""
    bins: list[tuple[int, PackingPattern]] = []
    for size, n_remaining in sorted(size_counts.items(), reverse=True):
        while n_remaining:
            best_index = bisect_left(bins, size, key=_remaining_capacity)
            fits_existing = best_index < len(bins)
            free_space, pattern = (
                bins.pop(best_index)
                if fits_existing
                else (capacity, PackingPattern(Counter(), n_remaining))
            )
            per_sequence = min(free_space // size, n_remaining)
            n_filled = min(pattern.n_sequences, n_remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * size,
                    PackingPattern(
                        pattern.items + Counter({size: per_sequence}), n_filled
                    ),
                ),
                key=_remaining_capacity,
            )
            if fits_existing and n_filled < pattern.n_sequences:
                insort(
                    bins,
                    (
                        free_space,
                        PackingPattern(pattern.items, pattern.n_sequences - n_filled),
                    ),
                    key=_remaining_capacity,
                )
            n_remaining -= per_sequence * n_filled
    return [pattern for _, pattern in bins]


def _remaining_capacity(entry: tuple[int, PackingPattern]) -> int:
    return entry[0]


def _places(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one placement row per pattern and size, giving the range of item ranks assigned to it."""
    assigned_counts, first_sequence = Counter(), 0
    for items, n_sequences in patterns:
        offset = 0
        for size, per_sequence in items.items():
            yield size, assigned_counts[
                size
            ], per_sequence * n_sequences, per_sequence, first_sequence, offset
            assigned_counts[size] += per_sequence * n_sequences
            offset += per_sequence * size
        first_sequence += n_sequences
