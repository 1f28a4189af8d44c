WITH whole_rows AS (
    SELECT 'staged_regions' AS table_name, to_json(t) AS content FROM staged_regions t
    UNION ALL SELECT 'staged_trends', to_json(t) FROM staged_trends t
    UNION ALL SELECT 'staged_users', to_json(t) FROM staged_users t
    UNION ALL SELECT 'staged_lives_in', to_json(t) FROM staged_lives_in t
    UNION ALL SELECT 'staged_contains', to_json(t) FROM staged_contains t
    UNION ALL SELECT 'staged_requested', to_json(t) FROM staged_requested t
),
staged_columns AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES ('staged_regions', ['region_id', 'name']),
                 ('staged_trends', ['trend_id', 'name', 'status']),
                 ('staged_users', ['user_id', 'username', 'birthdate', 'reg_date', 'gender']),
                 ('staged_lives_in', ['user_id', 'region_id']),
                 ('staged_contains', ['trend_id', 'text']),
                 ('staged_requested', ['user_id', 'request_id', 'text', 'request_date'])) AS t(table_name, names)
),
frequencies AS (
    SELECT table_name, column_name, content ->> column_name AS value, count(content) AS frequency
    FROM staged_columns LEFT JOIN whole_rows USING (table_name)
    GROUP BY ALL
),
sortable AS (
    SELECT *, if(ends_with(column_name, '_id'), try_cast(value AS BIGINT), NULL) AS number,
           if(column_name = 'request_date', value[:19], value) AS shown
    FROM frequencies
)
SELECT table_name, column_name, sum(frequency)::BIGINT AS row_count,
       coalesce(sum(frequency) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       any_value(shown ORDER BY number, value) AS min_value,
       any_value(shown ORDER BY number DESC, value DESC) AS max_value,
       any_value(shown ORDER BY frequency DESC, number, value) AS top_value,
       coalesce(max(frequency) FILTER (value IS NOT NULL), 0) AS top_count
FROM sortable
GROUP BY table_name, column_name
