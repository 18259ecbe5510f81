select order_id, status_type, status, timestamp as updated_at, count(*) as n_rows
from order_logs l
where timestamp = (select max(timestamp) from order_logs m where m.order_id = l.order_id and m.status_type = l.status_type)
group by all
