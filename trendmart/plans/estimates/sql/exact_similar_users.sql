WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, text FROM staged_requested WHERE user_id IS NOT NULL AND text IS NOT NULL)
    QUALIFY size >= 8
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_texts,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.text = b.text AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING jaccard >= 0.5
