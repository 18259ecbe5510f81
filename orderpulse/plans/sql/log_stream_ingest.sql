-- Distinct log rows.
-- DuckDB, tables as views under their own names; day start 2026-12-30 00:00, run time 2026-12-30 13:40 UTC.
SELECT DISTINCT * FROM order_logs
