-- Misspelt sent labels.
-- DuckDB, tables as views under their own names; day start 2026-12-30 00:00, run time 2026-12-30 13:40 UTC.
SELECT timestamp, order_id, group_id, status,
       CASE lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))
            WHEN 'product_name to provide data' THEN 'product_name to provide data'
            WHEN 'purchase approved' THEN 'Purchase approved'
            WHEN 'purchase denied' THEN 'Purchase denied'
            WHEN 'order delivered' THEN 'Order delivered' END AS canonical
FROM notification_logs
WHERE status NOT IN ('product_name to provide data', 'Purchase approved', 'Purchase denied', 'Order delivered')
