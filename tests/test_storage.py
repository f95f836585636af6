"""Tests for compression of landed responses and warehouse tables. All readings are synthetic."""

import pyarrow.parquet as pq

from pulselake.sources.landing import LandingZone
from pulselake.warehouse.layout import RAW, Warehouse
from tests.rows import (
    TWO_WEEK_RAW_ROWS,
    make_response_body,
    make_raw_points_df,
    make_responses_df,
    collect_sorted_rows,
)


def test_landed_responses_are_compressed_and_readable_alongside_uncompressed_files(
    spark, tmp_path
):
    body = make_response_body(
        *(
            (f"2024-01-01 {hour:02}:{minute:02}", minute)
            for hour in range(24)
            for minute in range(60)
        )
    )
    responses_df = make_responses_df(spark, [body, None])
    landing = LandingZone(spark, str(tmp_path)).land(responses_df)
    assert sum(file.stat().st_size for file in tmp_path.glob("part-*")) < len(body) / 5
    responses_df.write.mode("append").json(
        landing.path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
    assert collect_sorted_rows(landing.read()) == collect_sorted_rows(
        responses_df.union(responses_df)
    )


def test_tables_are_written_with_zstd_compression(spark, tmp_path):
    raw_table = Warehouse(spark, str(tmp_path))[RAW]
    raw_df = make_raw_points_df(spark, TWO_WEEK_RAW_ROWS)
    raw_table.append(raw_df)
    files = tmp_path.glob("raw/*/*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
    assert collect_sorted_rows(raw_table.read()) == collect_sorted_rows(raw_df)
