with begun as (
    select order_id, min(timestamp) as begun from order_logs group by order_id
), reached as (
    select order_id, status_id, min(timestamp) as reached from order_logs
    where status_type = 'f647edc5-ee1a-4d3b-a005-a049aebc4dae' group by order_id, status_id having min(timestamp) is not null
), places as (
    select distinct order_id, branch_id from order_elements join order_docs using (order_entity)
), delays as (
    select date_trunc('month', reached)::date as month, branch_id, status_id, date_diff('microsecond', begun, reached) as micros
    from reached join begun using (order_id) left join places using (order_id)
)
select month, branch_id, b.name as branch_name, status_id, count(*) as n_orders, sum(micros) / count(*) / 3.6e9 as mean_hours, median(micros) / 3.6e9 as median_hours
from delays left join branches b using (branch_id)
group by all
