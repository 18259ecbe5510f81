with held as (
    select distinct order_id, status_id, timestamp from order_logs
    where status_type = 'f647edc5-ee1a-4d3b-a005-a049aebc4dae' and timestamp is not null
), times as (
    select order_id, timestamp, lag(timestamp) over w as before, lead(timestamp) over w as after
    from (select distinct order_id, timestamp from held) window w as (partition by order_id order by timestamp)
), steps as (
    select h.*, t.after,
        exists (select 1 from held p where (p.order_id, p.status_id, p.timestamp) = (h.order_id, h.status_id, t.before)) as goes_on
    from held h join times t using (order_id, timestamp)
), periods as (
    select *, sum(if(goes_on, 0, 1)) over (partition by order_id, status_id order by timestamp) as period from steps
)
select order_id, status_id, min(timestamp) as valid_from, arg_max_null(after, timestamp) as valid_to
from periods group by order_id, status_id, period
