WITH
-- include distinct_ties
, forms AS (
    SELECT text, trim(regexp_replace(lower(nfc_normalize(text)), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS normal_text
    FROM (SELECT text FROM demand UNION SELECT text FROM listings)
)
SELECT text, trend_id, normal_text, search_count
FROM demand
JOIN forms USING (text)
JOIN (SELECT DISTINCT trend_id, normal_text FROM listings JOIN forms USING (text)) USING (normal_text)
ANTI JOIN listings USING (text, trend_id)
WHERE normal_text <> ''
