WITH
-- include anchor_tables
SELECT date_trunc('month', date)::DATE AS request_month, status_id, (2025 - year(reg_date))::INT AS tenure_years,
       count(DISTINCT request_id) AS request_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT trend_id) AS trend_count
FROM Trend_Status
JOIN Contains USING (trend_id)
JOIN Request_Date USING (request_id)
JOIN Requested USING (request_id)
JOIN User_Regdate USING (user_id)
WHERE date IS NOT NULL AND reg_date IS NOT NULL
GROUP BY ALL
