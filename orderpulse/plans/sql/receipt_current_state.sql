-- Latest rows of every receipt.
-- DuckDB, tables as views under their own names; day start 2026-12-30 00:00, run time 2026-12-30 13:40 UTC.
SELECT DISTINCT r.receipt_id, r.number, r.timestamp, r.active_mode, r.reserve_mode,
       coalesce(r.active_mode = 1 AND r.reserve_mode = 1, false) AS usable
FROM receipt_logs r JOIN (SELECT receipt_id, max(timestamp) AS ts FROM receipt_logs GROUP BY ALL) m
  ON r.receipt_id = m.receipt_id AND r.timestamp = m.ts
