-- The records of the six datasets, as text, from the raw CSV records.
split_records AS (
    SELECT bucket_name, object_name, record_no,
           regexp_extract(object_name, '^(Region-|Trend-|User-|LIVES_IN-|CONTAINS-|REQUESTED_)')[:-2] AS dataset,
           if(regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+'),
              list_transform(regexp_extract_all(csv_text || ',', '("([^"]|"")*"|[^",]*),', 1),
                             lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')),
              NULL) AS fields
    FROM csv_records
),
headers AS (SELECT bucket_name, object_name, fields AS header FROM split_records WHERE record_no = 0),
records AS (
    SELECT bucket_name, object_name, record_no, dataset, coalesce(len(fields) <> len(header), true) AS malformed,
           fields[list_position(header, 'regionId')] AS region_id,
           fields[list_position(header, 'trendId')] AS trend_id,
           fields[list_position(header, 'userId')] AS user_id,
           fields[list_position(header, 'requestId')] AS request_id,
           fields[list_position(header, 'name')] AS name,
           fields[list_position(header, 'status')] AS status,
           fields[list_position(header, 'username')] AS username,
           fields[list_position(header, 'birthdate')] AS birthdate,
           fields[list_position(header, 'regDate')] AS reg_date,
           fields[list_position(header, 'gender')] AS gender,
           fields[list_position(header, 'text')] AS text,
           fields[list_position(header, 'requestDate')] AS request_date
    FROM split_records LEFT JOIN headers USING (bucket_name, object_name)
    WHERE record_no > 0 AND dataset <> ''
)
