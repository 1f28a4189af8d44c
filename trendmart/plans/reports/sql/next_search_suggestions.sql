WITH
-- include search_transitions
, pairs AS (
    SELECT text, next_text, count(*) AS transition_count, count(DISTINCT user_id) AS user_count FROM transitions GROUP BY ALL
)
SELECT text,
       row_number() OVER (PARTITION BY text ORDER BY user_count DESC, transition_count DESC, next_text)::INT AS next_rank,
       next_text, transition_count, user_count, transition_count / sum(transition_count) OVER (PARTITION BY text) AS share
FROM pairs
QUALIFY next_rank <= 5
