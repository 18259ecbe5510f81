-- Latest value per order and attribute kind.
-- DuckDB, tables as views under their own names; day start 2026-12-30 00:00, run time 2026-12-30 13:40 UTC.
SELECT DISTINCT l.order_id, l.status_type, l.status, m.ts AS updated_at
FROM order_logs l JOIN (SELECT order_id, status_type, max(timestamp) AS ts FROM order_logs GROUP BY ALL) m
  ON l.order_id = m.order_id AND l.status_type = m.status_type AND l.timestamp = m.ts
