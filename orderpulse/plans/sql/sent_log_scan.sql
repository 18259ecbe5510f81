-- Sent keys a run can meet.
-- DuckDB, tables as views under their own names; day start 2026-12-30 00:00, run time 2026-12-30 13:40 UTC.
SELECT DISTINCT timestamp, order_id, status FROM notification_logs WHERE timestamp >= TIMESTAMP '2026-12-30 00:00:00'
