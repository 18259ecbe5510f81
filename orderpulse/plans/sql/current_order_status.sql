-- Latest status per order.
-- DuckDB, tables as views under their own names; day start 2026-12-30 00:00, run time 2026-12-30 13:40 UTC.
SELECT DISTINCT l.order_id, l.status_id, m.ts AS updated_at
FROM order_logs l JOIN (SELECT order_id, max(timestamp) AS ts FROM order_logs WHERE status_type = 'f647edc5-ee1a-4d3b-a005-a049aebc4dae' GROUP BY ALL) m
  ON l.order_id = m.order_id AND l.timestamp = m.ts
WHERE l.status_type = 'f647edc5-ee1a-4d3b-a005-a049aebc4dae'
