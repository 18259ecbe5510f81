-- Label of every receipt row.
-- DuckDB, tables as views under their own names; day start 2026-12-30 00:00, run time 2026-12-30 13:40 UTC.
SELECT receipt_id, concat('Receipt ', number, ' from ', strftime(timestamp, '%d.%m.%Y'), ' ', strftime(timestamp, '%H:%M:%S')) AS receipt FROM receipt_logs
