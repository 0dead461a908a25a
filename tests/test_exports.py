import pandas as pd

from sensorframe.plans.features import build_same_day_feature_table
from sensorframe.sources.csv_tables import read_csv, write_compressed_csv
from tests.helpers import assert_same_rows


def test_same_day_exports_are_lossless_and_under_half_uncompressed_size(
    spark, small_study, tmp_path
):
    build_same_day_feature_table(spark, small_study, tmp_path)
    for name in ("same_day_features", "same_day_labelled"):
        parquet_df, part_files = spark.read.parquet(
            str(tmp_path / f"{name}.parquet")
        ), list((tmp_path / name).glob("part-*"))
        assert_same_rows(
            read_csv(spark, str(tmp_path / name), parquet_df.schema),
            parquet_df,
            tolerance=0,
        )
        exported_pdf = pd.concat(map(pd.read_csv, part_files))
        assert (list(exported_pdf), len(exported_pdf)) == (
            parquet_df.columns,
            parquet_df.count(),
        )
        assert (
            sum(part.stat().st_size for part in part_files)
            < len(exported_pdf.to_csv(index=False)) / 2
        )


def test_session_config_can_disable_csv_compression(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sensorframe.csvCompression", "none")
    write_compressed_csv(session.range(0, 2, 1, 1), str(tmp_path / "plain"))
    assert [part.read_text() for part in (tmp_path / "plain").glob("part-*.csv")] == [
        "id\n0\n1\n"
    ]
