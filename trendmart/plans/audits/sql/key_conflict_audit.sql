WITH entities AS (
    SELECT 'Region' AS entity, region_id AS id, to_json(t) AS version FROM staged_regions t
    UNION ALL SELECT 'Trend', trend_id, to_json(t) FROM staged_trends t
    UNION ALL SELECT 'User', user_id, to_json(t) FROM staged_users t
    UNION ALL SELECT 'Request', request_id, to_json(t) FROM staged_requested t
),
repeated AS (FROM entities WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY entity, id) > 1),
conflicts AS (
    SELECT entity, id, name
    FROM (SELECT *, unnest(json_keys(version)) AS name FROM repeated)
    GROUP BY ALL
    HAVING count(DISTINCT [version ->> name]) > 1
)
SELECT entity, id, count(*) AS row_count, count(DISTINCT version) AS version_count,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM conflicts c
        WHERE c.entity = r.entity AND c.id = r.id) AS conflicting_columns
FROM repeated r
GROUP BY entity, id
