-- Distinct requests, users and trends per request month, trend status and user tenure in years at
-- :as_of. Users and trends are counted apart, so that a request id with many of both never
-- multiplies them.
WITH months AS (
    SELECT DISTINCT request_id, trunc(CAST(`date` AS DATE), 'month') AS request_month
    FROM anchor_model.Request_Date
    WHERE `date` IS NOT NULL
),
-- Any trend may hold a large part of all ties, so each is joined in pieces.
status_pieces AS (
    SELECT trend_id, status_id, explode(sequence(0, 255)) AS piece
    FROM (SELECT DISTINCT trend_id, status_id FROM anchor_model.Trend_Status)
),
trends AS (
    SELECT request_id, trend_id, status_id
    FROM (SELECT DISTINCT trend_id, request_id, pmod(hash(request_id), 256) AS piece
          FROM anchor_model.Contains)
    JOIN status_pieces USING (trend_id, piece)
),
tenures AS (
    SELECT DISTINCT user_id, year(:as_of) - year(reg_date) AS tenure_years
    FROM anchor_model.User_Regdate
    WHERE reg_date IS NOT NULL
),
-- The searches of the busiest users are joined in several pieces. The limit only bounds the
-- broadcast: any other user has at most a ten-thousandth of all searches and stays in one piece.
busy_users AS (
    SELECT user_id, count(*) AS searches, least(ceil(count(*) / 1000), 10000) AS pieces
    FROM anchor_model.Requested
    GROUP BY user_id
    HAVING searches > 1000
    ORDER BY searches DESC, user_id
    LIMIT 10000
),
search_pieces AS (
    SELECT /*+ BROADCAST(busy_users) */
           user_id, request_id, pmod(hash(request_id), coalesce(pieces, 1)) AS piece
    FROM (SELECT DISTINCT user_id, request_id FROM anchor_model.Requested)
    LEFT JOIN busy_users USING (user_id)
),
tenure_pieces AS (
    SELECT /*+ BROADCAST(busy_users) */
           user_id, tenure_years, explode(sequence(0, coalesce(pieces, 1) - 1)) AS piece
    FROM tenures
    LEFT JOIN busy_users USING (user_id)
),
requesters AS (
    SELECT request_id, user_id, tenure_years
    FROM search_pieces
    JOIN tenure_pieces USING (user_id, piece)
),
request_counts AS (
    SELECT request_month, status_id, tenure_years,
           count(DISTINCT request_id) AS request_count, count(DISTINCT trend_id) AS trend_count
    FROM months
    JOIN trends USING (request_id)
    JOIN (SELECT DISTINCT request_id, tenure_years FROM requesters) USING (request_id)
    GROUP BY request_month, status_id, tenure_years
),
-- Likewise for the users of the most reused request ids.
reused_ids AS (
    SELECT request_id, count(*) AS searches, least(ceil(count(*) / 200), 10000) AS pieces
    FROM anchor_model.Requested
    GROUP BY request_id
    HAVING searches > 200
    ORDER BY searches DESC, request_id
    LIMIT 10000
),
requester_pieces AS (
    SELECT /*+ BROADCAST(reused_ids) */
           request_id, user_id, tenure_years, pmod(hash(user_id), coalesce(pieces, 1)) AS piece
    FROM requesters
    LEFT JOIN reused_ids USING (request_id)
),
cell_pieces AS (
    SELECT /*+ BROADCAST(reused_ids) */
           request_id, request_month, status_id,
           explode(sequence(0, coalesce(pieces, 1) - 1)) AS piece
    FROM (SELECT DISTINCT request_id, status_id FROM trends)
    JOIN months USING (request_id)
    LEFT JOIN reused_ids USING (request_id)
),
user_counts AS (
    SELECT request_month, status_id, tenure_years, count(DISTINCT user_id) AS user_count
    FROM requester_pieces
    JOIN cell_pieces USING (request_id, piece)
    GROUP BY request_month, status_id, tenure_years
)
SELECT request_month, status_id, tenure_years, request_count, user_count, trend_count
FROM request_counts
JOIN user_counts USING (request_month, status_id, tenure_years)
