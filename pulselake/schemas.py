"""Explicit schemas for all external inputs. Schema inference is never used."""

RAW_POINTS = (
    "subject_id BIGINT, data_type STRING, extracted_at TIMESTAMP, "
    "start_time TIMESTAMP, end_time TIMESTAMP, value DOUBLE"
)
FEED_RESPONSES = (
    "response_id BIGINT, subject_id BIGINT, source_id STRING, range_id STRING, "
    "extracted_at TIMESTAMP, body STRING"
)
RUN_REQUESTS = (
    "request_id BIGINT, subject_id BIGINT, requested_at TIMESTAMP, start_date STRING, end_date STRING, "
    "data_types ARRAY<STRING>, full_refresh BOOLEAN"
)
SOURCE_CATALOGS = (
    "listing_id BIGINT, subject_id BIGINT, listed_at TIMESTAMP, body STRING"
)
SUBJECTS = "subject_id BIGINT, model_code STRING, time_zone STRING, linked_at TIMESTAMP"
METRIC_FEEDS = "source_id STRING, data_type STRING, value_field STRING"
DEVICE_MODELS = "model_code STRING, maker STRING, model_name STRING, device_kind STRING"

# Responses written by the extraction job also include the originating request ID.
EXTRACTED_RESPONSES = f"{FEED_RESPONSES}, request_id BIGINT"

# JSON response bodies from the API. intVal is read as a string so that an overflow cannot invalidate the whole body.
RESPONSE_BODY = """STRUCT<
    point ARRAY<STRUCT<
        startTimeNanos STRING, endTimeNanos STRING, originDataSourceId STRING,
        value ARRAY<STRUCT<intVal STRING, fpVal DOUBLE>>
    >>,
    error STRUCT<code BIGINT, message STRING>
>"""
CATALOG_BODY = """STRUCT<
    dataSource ARRAY<STRUCT<dataStreamId STRING, dataType STRUCT<name STRING>, device STRUCT<uid STRING>>>
>"""
