WITH
-- include distinct_ties
, undisputed AS (SELECT user_id, min(gender) AS searcher FROM genders GROUP BY user_id HAVING count(*) = 1),
counts AS (
    SELECT trend_id, gender, text, count(*) FILTER (searcher = gender) AS own_count,
           count(*) FILTER (searcher <> gender) AS other_count
    FROM trend_searches JOIN undisputed USING (user_id), unnest(['male', 'female']) AS t(gender)
    GROUP BY trend_id, gender, text
),
ratios AS (
    SELECT *, ((own_count + 1) / (sum(own_count) OVER side + 2))
              / ((other_count + 1) / (sum(other_count) OVER side + 2)) AS ratio
    FROM counts
    WINDOW side AS (PARTITION BY trend_id, gender)
)
SELECT trend_id, gender,
       row_number() OVER (PARTITION BY trend_id, gender ORDER BY (own_count + 1) / (other_count + 1) DESC, text)::INT
           AS text_rank,
       text, own_count, other_count, ratio
FROM ratios WHERE own_count >= 3
QUALIFY text_rank <= 5
