-- Label of every order document row.
-- DuckDB, tables as views under their own names; day start 2026-12-30 00:00, run time 2026-12-30 13:40 UTC.
SELECT order_entity, concat('Order ', number, ' from ', strftime(date, '%d.%m.%Y'), ' ', strftime(date, '%H:%M:%S')) AS order_label FROM order_docs
