-- The mart and its parts, from the anchor tables, with every combination of rows spelled out.
trend_facts AS (
    SELECT trend_id, t.name AS trend_name, region_id, r.name AS region, request_id,
           (2025 - year(birthdate))::INT AS age
    FROM Trend_Name t
    JOIN Contains USING (trend_id)
    JOIN Requested USING (request_id)
    JOIN User_Birthdate USING (user_id)
    JOIN User_Gender USING (user_id)
    JOIN Lives USING (user_id)
    JOIN Region_Name r USING (region_id)
),
request_facts AS (
    SELECT trend_id, region_id, request_id, gender_id, text
    FROM Contains
    JOIN Request_Text USING (request_id)
    JOIN Requested USING (request_id)
    JOIN User_Gender USING (user_id)
    JOIN Lives USING (user_id)
),
age_statistics AS (
    SELECT trend_id, trend_name, count(*) AS request_count,
           min(age) AS min_age, round(avg(age)) AS avg_age, max(age) AS max_age, region_id, region
    FROM trend_facts
    GROUP BY ALL
),
first_names AS (
    FROM age_statistics
    QUALIFY row_number() OVER (PARTITION BY trend_id, region_id ORDER BY trend_name, region) = 1
),
gender_texts AS (
    SELECT trend_id, region_id, if(gender_id = 1, 'male', 'female') AS gender, text, count(*) AS request_count
    FROM request_facts
    GROUP BY ALL
),
ranked_texts AS (
    SELECT *, row_number() OVER (
        PARTITION BY trend_id, region_id, gender ORDER BY text IS NULL, request_count DESC, text
    ) AS place
    FROM gender_texts
),
gender_members AS (
    SELECT trend_id, region_id, gender,
           '"' || gender || '":{"request_count":' || sum(request_count) || ',"popular_keys":{'
           || coalesce(string_agg(to_json(text)::VARCHAR || ':' || request_count, ',' ORDER BY place)
                       FILTER (place <= 5 AND text IS NOT NULL), '')
           || '}}' AS member
    FROM ranked_texts
    GROUP BY trend_id, region_id, gender
),
gender_documents AS (
    SELECT trend_id, region_id, '{' || string_agg(member, ',' ORDER BY gender DESC) || '}' AS gender_stats
    FROM gender_members
    GROUP BY trend_id, region_id
),
mart AS (
    SELECT trend_id, region_id, trend_name AS trend, region, request_count, min_age, avg_age, max_age,
           coalesce(gender_stats, '{}') AS gender_stats
    FROM first_names
    LEFT JOIN gender_documents USING (trend_id, region_id)
)
