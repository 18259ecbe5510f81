with days as (
    select unnest(range(date '2026-09-30', date '2027-01-01', interval 1 day))::date as day
), rows as (
    select distinct order_id, status_id, timestamp from order_logs where status_type = 'f647edc5-ee1a-4d3b-a005-a049aebc4dae' and timestamp is not null
), ends as (
    select day, order_id, max(timestamp) as timestamp from days join rows on timestamp < day + interval 1 day group by day, order_id
), places as (
    select distinct order_id, branch_id from order_elements join order_docs using (order_entity)
), held as (
    select day, order_id, branch_id, status_id from ends join rows using (order_id, timestamp) left join places using (order_id)
), compared as (
    select coalesce(h.day, b.day + 1) as day, coalesce(h.branch_id, b.branch_id) as branch_id, coalesce(h.status_id, b.status_id) as status_id,
        h.day is not null as now, b.day is not null as before
    from held h full join held b
        on b.day = h.day - 1 and b.order_id = h.order_id and b.status_id = h.status_id and b.branch_id is not distinct from h.branch_id
)
select day, branch_id, b.name as branch_name, status_id, count(*) filter (now) as n_orders,
    count(*) filter (now and not before) as n_entered, count(*) filter (before and not now) as n_left
from compared left join branches b using (branch_id)
where day between '2026-10-01' and '2026-12-31'
group by all
