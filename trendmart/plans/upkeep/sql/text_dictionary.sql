SELECT text, row_number() OVER (ORDER BY min(load_no), text) AS text_id, min(load_no) AS first_load,
       count(*) FILTER (load_no = 2) AS search_count
FROM (SELECT text, 1 AS load_no FROM staged_contains UNION ALL SELECT text, 2 FROM staged_requested)
WHERE text IS NOT NULL
GROUP BY text
