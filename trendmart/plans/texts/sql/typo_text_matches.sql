WITH
-- include distinct_ties
, spelled AS (SELECT text FROM demand UNION SELECT text FROM listings),
-- include one_edit_texts
SELECT text, b AS listed_text, CASE growth WHEN 1 THEN 'insert' WHEN -1 THEN 'delete' ELSE 'replace' END AS edit,
       search_count
FROM unlisted JOIN one_edit ON a = text
WHERE b IN (SELECT text FROM listings)
