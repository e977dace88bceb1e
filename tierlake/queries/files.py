"""Queries over delivered CSV files, the JSON quarantine archive and the object listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierlake.audits.objects import (
    get_load_status,
    get_latest_partitions,
    storage_report,
)
from tierlake.audits.rejects import (
    aggregate_quality_metrics,
    count_by_rejection_reasons,
)
from tierlake.operators.quality import ORDER_RULES, Validation, concat_reasons
from tierlake.plans.deliveries import import_archive, ingest_deliveries
from tierlake.plans.ingest import raw_inventory
from tierlake.queries import shared_sql as sql
from tierlake.queries.inputs import create_lake_with_raw, create_scratch_lake
from tierlake.schemas import (
    CUSTOMERS,
    INGEST_DATE,
    ORDERS,
    PRODUCTS,
    QUARANTINED_ORDERS,
    REJECTION_REASONS,
)
from tierlake.session import make_scratch_path
from tierlake.sources.csv_files import (
    PLAIN_DIALECT,
    QUOTED_DIALECT,
    CsvDelivery,
    filter_feed_files,
    read_with_inferred_schema,
    summarize_schema_drift,
)
from tierlake.sources.extract import Extract
from tierlake.sources.json_files import JsonArchive
from tierlake.sources.raw import get_latest_dimensions

_RULE_NAMES = [rule.name for rule in ORDER_RULES]

_ORDER_LINES_CTE = r"""
    order_files AS (
        SELECT file_path, regexp_extract(file_path, 'ingest_date=([^/]+)', 1) AS ingest_date,
               strlen(content) AS file_size_bytes,
               [[regexp_replace(field, '(?s)^"(.*)"$', '\1') FOR field IN string_split(line, ',')]
                FOR line IN regexp_split_to_array(
                    regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') IF line <> ''] AS lines
        FROM landing_files
        WHERE regexp_full_match(file_path, 'raw/orders/ingest_date=[^/]+/[^/]*\.csv')),
    headed AS (
        SELECT *, lines[1] AS header,
               list_sort([name FOR name IN lines[1] IF name IN
                          ('order_id', 'customer_id', 'product_id', 'quantity', 'order_date')])
               = ['customer_id', 'order_date', 'order_id', 'product_id', 'quantity'] AS accepted
        FROM order_files),
    order_lines AS (
        SELECT *, accepted AND len(fields) = len(header) AND list_bool_and([
                   regexp_full_match(fields[list_position(header, name)], '(-?[0-9]{1,18})?')
                   FOR name IN ['order_id', 'customer_id', 'product_id', 'quantity']]) AS good
        FROM (SELECT * EXCLUDE (lines), unnest(lines[2:]) AS fields FROM headed)),
    delivered AS (
        SELECT try_cast(fields[list_position(header, 'order_id')] AS BIGINT) AS order_id,
               try_cast(fields[list_position(header, 'customer_id')] AS BIGINT) AS customer_id,
               try_cast(fields[list_position(header, 'product_id')] AS BIGINT) AS product_id,
               try_cast(fields[list_position(header, 'quantity')] AS BIGINT) AS quantity,
               nullif(fields[list_position(header, 'order_date')], '') AS order_date,
               ingest_date, file_path, file_size_bytes
        FROM order_lines WHERE good)"""

_ARCHIVE_CTE = r"""
    pieces AS (
        SELECT file_path, unnest(CASE
            WHEN NOT regexp_matches(content, '^\s*\[') THEN string_split(content, chr(10))
            WHEN json_valid(content) THEN [piece::VARCHAR FOR piece IN content::JSON::JSON[]]
        END) AS piece
        FROM quarantine_files),
    archived AS (
        SELECT (record ->> 'order_id')::DECIMAL(38, 0)::BIGINT AS order_id,
               (record ->> 'customer_id')::DECIMAL(38, 0)::BIGINT AS customer_id,
               (record ->> 'product_id')::DECIMAL(38, 0)::BIGINT AS product_id,
               (record ->> 'quantity')::DECIMAL(38, 0)::BIGINT AS quantity,
               record ->> 'order_date' AS order_date,
               array_to_string((record -> 'rejection_reasons')::VARCHAR[], '|')
                   AS rejection_reasons,
               nullif(regexp_extract(file_path, '(?:^|/)data=([^/]*)/', 1), '') AS ingest_date,
               file_path
        FROM (SELECT file_path, try_cast(piece AS JSON) AS record FROM pieces)
        WHERE json_type(record) = 'OBJECT')"""

_OBJECTS_CTE = f"""
    named AS (
        SELECT *, regexp_extract(object_key, '(?s)^.*/') AS folder,
               regexp_matches(object_key, '(^|/)[^_./][^/]*$') AS is_data,
               regexp_extract(object_key, '^([^/]+/[^/]+)/(ingest_date|data)=([^/]+)/',
                              ['table_path', 'key', 'date']) AS parts
        FROM lake_objects),
    objects AS (
        SELECT *, {sql.parse_strict_date("parts.date")}::VARCHAR AS folder_date,
               len(string_split(object_key, '/')) = 4 AS direct
        FROM named)"""


def _read_order_delivery(spark: SparkSession, data_dir: str) -> CsvDelivery:
    return CsvDelivery(
        Extract(spark, data_dir).table("landing_files"), ORDERS, PLAIN_DIALECT
    )


def _read_archive(spark: SparkSession, data_dir: str) -> JsonArchive:
    return JsonArchive(
        Extract(spark, data_dir).table("quarantine_files"), QUARANTINED_ORDERS
    )


def _tag_with_latest_snapshots(
    spark: SparkSession, data_dir: str, orders: DataFrame
) -> DataFrame:
    return Validation(
        orders, get_latest_dimensions(Extract(spark, data_dir), attributes=())
    ).tagged()


STORED_CUSTOMERS_SQL = """
    SELECT customer_id, nullif(name, '') AS name, nullif(city, '') AS city,
           nullif(state, '') AS state, ingest_date
    FROM raw_customers"""


def raw_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every customer snapshot as CSV and read all partitions back as one table."""
    return create_lake_with_raw(spark, data_dir, CUSTOMERS).read(CUSTOMERS)


DELIVERED_ORDERS_SQL = (
    f"WITH {_ORDER_LINES_CTE} SELECT * EXCLUDE (file_size_bytes) FROM delivered"
)


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered order files into typed rows, writing malformed records separately."""
    return _read_order_delivery(spark, data_dir).load(
        make_scratch_path(spark, "order_faults")
    )


def csv_scan_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered customer files, which may contain multiline quoted fields."""
    delivery = CsvDelivery(
        Extract(spark, data_dir).table("landing_files"), CUSTOMERS, QUOTED_DIALECT
    )
    return delivery.load(make_scratch_path(spark, "customer_faults"))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered product files with schema inference.

    The inferred types are then widened to the Raw table's schema, so that a delivery with only
    integer prices has the same schema as any other.
    """
    files = filter_feed_files(Extract(spark, data_dir).table("landing_files"), PRODUCTS)
    return read_with_inferred_schema(files, QUOTED_DIALECT).to(PRODUCTS.folder_schema)


DELIVERY_STATUS_SQL = f"""
    WITH {_ORDER_LINES_CTE},
    counted AS (
        SELECT file_path, count(*) FILTER (good) AS good_lines FROM order_lines GROUP BY ALL)
    SELECT file_path, ingest_date, greatest(len(lines) - 1, 0) AS data_lines,
           data_lines - coalesce(good_lines, 0) AS bad_lines,
           CASE WHEN len(lines) = 0 THEN 'empty' WHEN NOT accepted THEN 'bad_header'
                WHEN data_lines = 0 THEN 'no_rows' WHEN bad_lines > 0 THEN 'bad_lines'
                ELSE 'ok' END AS verdict
    FROM headed LEFT JOIN counted USING (file_path)"""


def csv_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each delivered order file without loading it."""
    return _read_order_delivery(spark, data_dir).verdicts()


SCHEMA_DRIFT_SQL = f"""
    WITH {_ORDER_LINES_CTE},
    header_columns AS (
        SELECT file_path, ingest_date, len(header) AS width, unnest(header) AS column_name,
               generate_subscripts(header, 1)::INT AS position
        FROM headed),
    cells AS (
        SELECT h.*, nullif(fields[position], '') AS cell FROM header_columns h
        LEFT JOIN order_lines l ON l.file_path = h.file_path AND len(fields) = width),
    typed AS (
        SELECT file_path, ingest_date, position, column_name,
               CASE WHEN count(cell) = 0 THEN 'empty'
                    WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'bigint'
                    WHEN bool_and(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
                    ELSE 'string' END AS inferred_type
        FROM cells GROUP BY ALL)
    SELECT ingest_date, position, column_name, inferred_type, count(*) AS files,
           (position, column_name, inferred_type) IN (
               (1, 'order_id', 'bigint'), (2, 'customer_id', 'bigint'), (3, 'product_id', 'bigint'),
               (4, 'quantity', 'bigint'), (5, 'order_date', 'string')) AS as_declared
    FROM typed GROUP BY ALL"""


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the delivered order files and the declared schema."""
    return summarize_schema_drift(
        Extract(spark, data_dir).table("landing_files"), ORDERS, PLAIN_DIALECT
    )


REJECTS_PER_FILE_SQL = f"""
    WITH {_ORDER_LINES_CTE}, {sql.build_layer_ctes("delivered", newest_snapshots=True)}
    SELECT file_path, file_size_bytes, count(*) AS orders, {sql.FAILURE_COUNTS},
           count(*) FILTER (rejected) AS rejected
    FROM checked GROUP BY ALL"""


def rejects_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule failures per delivered order file, validating against the latest snapshots."""
    tagged = _tag_with_latest_snapshots(
        spark, data_dir, _read_order_delivery(spark, data_dir).rows()
    )
    file_columns = ["file_path", "file_size_bytes"]
    return aggregate_quality_metrics(tagged, *file_columns).select(
        *file_columns, col("orders_read").alias("orders"), *_RULE_NAMES, "rejected"
    )


def job_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the well-formed records of all delivered files and return the Raw inventory."""
    lake = create_scratch_lake(spark)
    ingest_deliveries(lake, Extract(spark, data_dir).table("landing_files"))
    return raw_inventory(lake)


ARCHIVED_REJECTS_SQL = f"WITH {_ARCHIVE_CTE} SELECT * FROM archived"


def json_scan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quarantine archive into typed rows, writing corrupt records separately."""
    records = _read_archive(spark, data_dir).load(
        make_scratch_path(spark, "archive_faults")
    )
    return records.withColumn(REJECTION_REASONS, concat_reasons())


ARCHIVED_REASONS_SQL = f"""
    WITH {_ARCHIVE_CTE}
    SELECT ingest_date, rejection_reasons, count(*) AS order_rows FROM archived
    WHERE {sql.parse_strict_date("ingest_date")} IS NOT NULL GROUP BY ALL"""


def job_import_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the archive into the quarantine table and count rows by date and rejection reasons."""
    lake = create_scratch_lake(spark)
    import_archive(lake, Extract(spark, data_dir).table("quarantine_files"))
    return count_by_rejection_reasons(lake.read(QUARANTINED_ORDERS))


RECOVERABLE_ARCHIVE_SQL = f"""
    WITH {_ARCHIVE_CTE}, {sql.build_layer_ctes("archived", newest_snapshots=True)}
    SELECT ingest_date, count(*) AS records, {sql.FAILURE_COUNTS},
           count(*) FILTER (NOT rejected) AS recoverable
    FROM checked GROUP BY ALL"""


def quarantine_archive_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate the archive against the latest snapshots and count recoverable rows per load."""
    tagged = _tag_with_latest_snapshots(
        spark, data_dir, _read_archive(spark, data_dir).rows()
    )
    return aggregate_quality_metrics(tagged, INGEST_DATE).select(
        INGEST_DATE,
        col("orders_read").alias("records"),
        *_RULE_NAMES,
        col("valid").alias("recoverable"),
    )


LATEST_FOLDERS_SQL = f"""
    WITH {_OBJECTS_CTE},
    dated AS (
        SELECT *, is_data AND direct
                  AND folder_date = max(folder_date) OVER (PARTITION BY parts.table_path) AS counts
        FROM objects WHERE folder_date IS NOT NULL)
    SELECT parts.table_path AS table_path, max(folder_date) AS latest_date,
           count(DISTINCT folder_date) AS dates, count(*) FILTER (counts) AS data_files,
           coalesce(sum(size_bytes) FILTER (counts), 0)::BIGINT AS data_bytes
    FROM dated GROUP BY ALL"""


def latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's latest date partition from the object listing."""
    return get_latest_partitions(Extract(spark, data_dir).table("lake_objects"))


BACKLOG_SQL = f"""
    WITH {_OBJECTS_CTE}
    SELECT folder_date AS ingest_date,
           max(modified_at) FILTER (parts.table_path = 'raw/orders') AS raw_at,
           max(modified_at) FILTER (parts.table_path = 'processed/sales_fact') AS silver_at,
           max(modified_at) FILTER (parts.table_path = 'gold/sales_by_state_category') AS gold_at,
           CASE WHEN silver_at IS NULL THEN 'silver_missing'
                WHEN silver_at < raw_at THEN 'silver_stale'
                WHEN gold_at IS NULL THEN 'gold_missing'
                WHEN gold_at < silver_at THEN 'gold_stale' ELSE 'done' END AS status
    FROM objects WHERE direct AND folder_date IS NOT NULL AND parts.key = 'ingest_date'
    GROUP BY folder_date HAVING raw_at IS NOT NULL"""


def lake_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Raw loads with missing or stale Silver or Gold output, based on the object listing."""
    return get_load_status(Extract(spark, data_dir).table("lake_objects"))


STORAGE_PER_FOLDER_SQL = f"""
    WITH {_OBJECTS_CTE}
    SELECT folder, CASE WHEN direct THEN folder_date END AS ingest_date, count(*) AS objects,
           sum(size_bytes)::BIGINT AS total_bytes, count(*) FILTER (is_data) AS data_files,
           count(*) FILTER (is_data AND size_bytes < 1048576) AS small_files,
           count(*) FILTER (is_data AND size_bytes = 0) AS empty_files,
           max(size_bytes) FILTER (is_data) AS largest_bytes
    FROM objects GROUP BY ALL"""


def lake_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects, bytes, small files and empty files per folder in the object listing."""
    return storage_report(Extract(spark, data_dir).table("lake_objects"))
