from pyspark.sql.functions import col, count, count_if

from sensorframe.llm import bloom


def test_no_false_negatives_and_few_false_positives_until_saturated(spark, monkeypatch):
    def count_matches(n_keys):
        matched_df = spark.range(20_000).filter(
            bloom.build_bloom_filter(spark.range(n_keys), "id")(col("id"))
        )
        return tuple(matched_df.agg(count_if(col("id") < n_keys), count("*")).first())

    assert count_matches(0) == (0, 0)
    true_positives, total_matches = count_matches(1000)
    assert true_positives == 1000 and total_matches < 1300
    monkeypatch.setattr(bloom, "_MOST_WORDS", 2)
    assert count_matches(1000) == (1000, 20_000)
