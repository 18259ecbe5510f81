-- Lookup keys with several values.
-- DuckDB, tables as views under their own names; day start 2026-12-30 00:00, run time 2026-12-30 13:40 UTC.
SELECT 'users' AS table_name, user_id AS key_value, count(DISTINCT (name,)) AS n_values, count(*) AS n_rows FROM users GROUP BY user_id HAVING count(DISTINCT (name,)) >= 2
UNION ALL SELECT 'products', id, count(DISTINCT (product_name,)), count(*) FROM products GROUP BY id HAVING count(DISTINCT (product_name,)) >= 2
UNION ALL SELECT 'branches', branch_id, count(DISTINCT (name,)), count(*) FROM branches GROUP BY branch_id HAVING count(DISTINCT (name,)) >= 2
UNION ALL SELECT 'branch_hierarchy', branch_id, count(DISTINCT (division_id,)), count(*) FROM branch_hierarchy GROUP BY branch_id HAVING count(DISTINCT (division_id,)) >= 2
UNION ALL SELECT 'order_docs', order_entity, count(DISTINCT (number, date, branch_id, user_id)), count(*) FROM order_docs GROUP BY order_entity HAVING count(DISTINCT (number, date, branch_id, user_id)) >= 2
