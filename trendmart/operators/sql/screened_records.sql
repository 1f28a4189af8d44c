-- Text records with typed values and the reason, if any, to reject them.
parsed_records AS (
    SELECT * REPLACE (
        if(region_id SIMILAR TO '[0-9]+', try_cast(region_id AS BIGINT), NULL) AS region_id,
        if(trend_id SIMILAR TO '[0-9]+', try_cast(trend_id AS BIGINT), NULL) AS trend_id,
        if(user_id SIMILAR TO '[0-9]+', try_cast(user_id AS BIGINT), NULL) AS user_id,
        if(request_id SIMILAR TO '[0-9]+', try_cast(request_id AS BIGINT), NULL) AS request_id,
        if(birthdate SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(birthdate AS DATE), NULL) AS birthdate,
        if(reg_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(reg_date AS DATE), NULL) AS reg_date,
        if(request_date SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?',
           try_cast(request_date AS TIMESTAMP), NULL) AS request_date
    ), list_count([birthdate, reg_date, request_date]) AS dates_given
    FROM records
),
screened AS (
    SELECT *, CASE
        WHEN malformed THEN 'malformed'
        WHEN list_count([region_id, trend_id, user_id, request_id]) < if(dataset IN ('LIVES_IN', 'REQUESTED'), 2, 1)
            THEN 'bad_id'
        WHEN list_count([birthdate, reg_date, request_date]) < dates_given THEN 'bad_date'
        WHEN dataset = 'User' AND coalesce(gender, '') NOT IN ('Male', 'Female') THEN 'bad_gender'
        WHEN dataset = 'Trend' AND coalesce(status, '') NOT IN ('active', 'inactive') THEN 'bad_status'
    END AS reject_reason
    FROM parsed_records
)
