with rows as (
    select 'order_logs' as table_name, timestamp, order_id from order_logs
    union all
    select 'notification_logs', timestamp, order_id from notification_logs
)
select table_name, timestamp::date as day, count(*) as n_rows, count(distinct order_id) as n_orders,
    min(timestamp) as first_time, max(timestamp) as last_time
from rows group by all
