with meant(label) as (
    values ('product_name to provide data'), ('Purchase approved'), ('Purchase denied'), ('Order delivered')
), calls(status_id, label) as (
    values ('ab70cbfa-3d38-44e9-93ab-28c97eda60df', 'product_name to provide data'), ('c077dca9-5055-436d-8b25-bd12fd566462', 'Purchase approved'),
        ('f2692cbc-0aba-4dad-82e8-81ce2ea0738b', 'Purchase denied'), ('6dd68cf8-5e1c-40bf-88c0-08ed797798dd', 'Order delivered')
), triggers as (
    select timestamp, order_id, label from order_logs join calls using (status_id) where timestamp is not null
), announced as (
    select n.timestamp, n.order_id, coalesce(m.label, n.status) as label
    from notification_logs n left join meant m on lower(m.label) = lower(regexp_replace(n.status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
), called as (
    select timestamp, order_id, label, count(*) as n from triggers group by all
), told as (
    select timestamp, order_id, label, count(*) as n from announced group by all
)
select timestamp, order_id, label, coalesce(c.n, 0) as n_triggers, coalesce(t.n, 0) as n_sent,
    case when t.n is null then 'never_sent' when c.n is null then 'no_trigger' else 'sent' end as outcome
from called c full join told t using (timestamp, order_id, label)
