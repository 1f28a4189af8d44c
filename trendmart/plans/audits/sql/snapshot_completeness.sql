WITH expected AS (
    SELECT bucket_name, unnest(['Region-', 'Trend-', 'User-', 'LIVES_IN-', 'CONTAINS-', 'REQUESTED_']) AS prefix
    FROM (SELECT DISTINCT bucket_name FROM csv_records)
),
files AS (
    SELECT bucket_name, object_name, count(*) FILTER (record_no > 0) AS records,
           any_value(csv_text) FILTER (record_no = 0) AS header,
           try_cast(regexp_extract(object_name, '^REQUESTED_([0-9]{1,9})\.csv$', 1) AS BIGINT) AS chunk
    FROM csv_records GROUP BY bucket_name, object_name
),
report AS (
    SELECT e.bucket_name, prefix[:-2] AS dataset, count(object_name) AS file_count,
           coalesce(sum(records), 0)::BIGINT AS record_count, count(*) FILTER (records = 0) AS empty_files,
           count(DISTINCT header) AS header_variants,
           coalesce(max(chunk), 0) - count(DISTINCT chunk) FILTER (chunk > 0) AS missing_chunks
    FROM expected e LEFT JOIN files f ON f.bucket_name = e.bucket_name AND starts_with(object_name, prefix)
    GROUP BY e.bucket_name, prefix
)
SELECT *, bool_and(file_count > 0 AND missing_chunks = 0) OVER (PARTITION BY bucket_name) AS bucket_complete FROM report
