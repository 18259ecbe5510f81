-- Sent history per day and rule.
-- DuckDB, tables as views under their own names; day start 2026-12-30 00:00, run time 2026-12-30 13:40 UTC.
SELECT CAST(timestamp AS DATE) AS day, group_id, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders, count(DISTINCT user_id) AS n_users FROM notification_logs GROUP BY ALL
