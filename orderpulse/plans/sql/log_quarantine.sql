-- Unusable log rows with reasons.
-- DuckDB, tables as views under their own names; day start 2026-12-30 00:00, run time 2026-12-30 13:40 UTC.
SELECT *, 'null_time' AS reason FROM order_logs WHERE timestamp IS NULL
UNION ALL SELECT *, 'null_value' FROM order_logs WHERE status IS NULL
UNION ALL SELECT *, 'unknown_kind' FROM order_logs WHERE status_type NOT IN ('f647edc5-ee1a-4d3b-a005-a049aebc4dae', 'c54b4044-3427-4d6a-9baf-8a1a9c956091',
    'f7c568cd-5aa0-42aa-9849-a9c2e2ebafba', 'ca45dfff-4213-46a9-abe2-547098e07e82', '2adba333-cb43-4e3c-bd5d-47b33a90fa2e')
UNION ALL SELECT *, 'unknown_status' FROM order_logs WHERE status_type = 'f647edc5-ee1a-4d3b-a005-a049aebc4dae' AND status_id NOT IN (
    'd29db501-a82c-4c82-bd10-205bc392f3ad', '6a8572fc-6619-429d-8c63-0b8d8886ec14', 'ab70cbfa-3d38-44e9-93ab-28c97eda60df',
    'ed2f03d8-06ce-4769-9bd1-11328c976a81', 'c077dca9-5055-436d-8b25-bd12fd566462', 'f2692cbc-0aba-4dad-82e8-81ce2ea0738b',
    '77fcaf27-3287-4cdc-a21d-400ab53cbd2e', '023bfd6d-df4e-4b9f-ade9-66f6d02292f2', '6dd68cf8-5e1c-40bf-88c0-08ed797798dd',
    '0d8fbd35-326a-418d-875a-b1d62bb0509a', 'bbc07513-8528-4580-82cc-1338feaf8452', '733e5603-5e15-400c-91e9-e6e33b5d52d3')
UNION ALL SELECT l.*, 'dangling_receipt' FROM order_logs l WHERE l.status_type = 'c54b4044-3427-4d6a-9baf-8a1a9c956091'
    AND NOT EXISTS (SELECT 1 FROM receipt_logs r WHERE r.receipt_id = l.status)
UNION ALL SELECT l.*, 'dangling_product' FROM order_logs l WHERE l.status_type = 'f7c568cd-5aa0-42aa-9849-a9c2e2ebafba'
    AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = l.status)
UNION ALL SELECT l.*, 'unknown_order' FROM order_logs l WHERE NOT EXISTS (SELECT 1 FROM order_elements e WHERE e.order_id = l.order_id)
