from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import col, floor, lit, spark_partition_id

from sensorframe.operators.skew import (
    number_duplicates,
    running_sums,
    shuffled_running_sums,
    skew_safe_left_join,
)
from tests.helpers import assert_same_rows, create_df, values


def test_running_sums_accumulate_across_blocks_including_null_group(spark):
    df = create_df(
        spark,
        [(group, i) for group in ("a", None) for i in range(50)],
        "group string, i long",
    )
    sums_df = running_sums(
        df, ["group"], floor(col("i") / 7), ["i"], {"so_far": col("i")}
    )
    expected = [(running_sum, sum(range(50))) for running_sum in accumulate(range(50))]
    assert (
        values(sums_df.orderBy("group", "i"), "so_far", "so_far_total") == expected * 2
    )


def test_shuffled_row_numbers_form_permutation_independent_of_partitioning(spark):
    def get_row_numbers(n_partitions, seed):
        df = spark.range(0, 200, 1, n_partitions).withColumn("group", lit("all"))
        return values(
            shuffled_running_sums(
                df, ["group"], ["id"], seed, {"place": lit(1)}
            ).orderBy("id"),
            "place",
        )

    row_numbers = get_row_numbers(1, seed=42)
    assert sorted(row_numbers) == list(range(1, 201)) != row_numbers
    assert get_row_numbers(7, seed=42) == row_numbers != get_row_numbers(1, seed=43)


def test_large_duplicate_group_is_numbered_across_multiple_partitions(cramped_spark):
    df = create_df(
        cramped_spark,
        [("hot",)] * 200 + [(None,)] * 2 + [("edge",)] * 17,
        "value string",
    )
    numbered_rows = (
        number_duplicates(df, "copy").withColumn("task", spark_partition_id()).collect()
    )
    for value, n_copies in (("hot", 200), (None, 2), ("edge", 17)):
        assert sorted(row.copy for row in numbered_rows if row.value == value) == list(
            range(1, n_copies + 1)
        )
    assert len({row.task for row in numbered_rows if row.value == "hot"}) > 3


def test_right_side_hot_key_is_joined_across_multiple_partitions(cramped_spark):
    left_df = create_df(
        cramped_spark,
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")],
        "key long, tag string",
    )
    right_df = cramped_spark.range(403).selectExpr(
        "CASE WHEN id < 400 THEN 1L WHEN id = 400 THEN 2L END AS key", "id"
    )
    joined_df = skew_safe_left_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))
    rows_per_partition = Counter(
        values(joined_df.withColumn("task", spark_partition_id()), "task")
    )
    assert max(rows_per_partition.values()) < 400
