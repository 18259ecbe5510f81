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
), waiting as (
    select distinct order_id, timestamp, label,
        case label when 'product_name to provide data' then 1 when 'Purchase denied' then 2 when 'Order delivered' then 3 end::int as group_id
    from triggers where label <> 'Purchase approved'
), settling as (
    select order_id, timestamp as settled_at, 1 as group_id from order_logs where status_id = 'ed2f03d8-06ce-4769-9bd1-11328c976a81'
    union all
    select order_id, timestamp, 2 from order_logs
    where status in ('77fcaf27-3287-4cdc-a21d-400ab53cbd2e', '023bfd6d-df4e-4b9f-ade9-66f6d02292f2')
    union all
    select order_id, timestamp, 3 from order_logs where status = '0d8fbd35-326a-418d-875a-b1d62bb0509a'
), settled as (
    select w.*, exists (select 1 from announced a where (a.order_id, a.timestamp, a.label) = (w.order_id, w.timestamp, w.label)) as sent,
        (select min(settled_at) from settling s where s.order_id = w.order_id and s.group_id = w.group_id and s.settled_at >= w.timestamp) as settled_at
    from waiting w
), delayed as (
    select group_id, sent, date_diff('microsecond', timestamp, settled_at) as delay from settled
)
select group_id, sent, count(*) as n_triggers, count(delay) as n_settled, 
    sum(delay) / count(delay) / 1e6 as mean_delay, median(delay) / 1e6 as median_delay
from delayed group by group_id, sent
