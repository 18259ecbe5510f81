with orders as (
    select order_id from order_elements union select order_id from order_logs
), docs as (
    select distinct order_id, number, date, branch_id, user_id from order_elements join order_docs using (order_entity)
), latest as (
    select distinct order_id, status_type, status, status_id from order_logs l
    where timestamp = (select max(timestamp) from order_logs m where m.order_id = l.order_id and m.status_type = l.status_type)
), facts as (
    select order_id, 'labels' as fact,
        concat('Order ', number, ' from ', strftime(date, '%d.%m.%Y'), ' ', strftime(date, '%H:%M:%S')) as text from docs
    union select order_id, 'branches', name from docs join branches using (branch_id)
    union select order_id, 'authors', name from docs join users using (user_id)
    union select order_id, 'statuses', status_id from latest where status_type = 'f647edc5-ee1a-4d3b-a005-a049aebc4dae'
    union select order_id, 'products', product_name from latest join products on id = status
        where status_type = 'f7c568cd-5aa0-42aa-9849-a9c2e2ebafba'
    union select order_id, 'receipts', number from latest join receipt_logs on receipt_id = status
        where status_type = 'c54b4044-3427-4d6a-9baf-8a1a9c956091'
    union select order_id, 'assignees', name from latest join users on user_id = status
        where status_type = '2adba333-cb43-4e3c-bd5d-47b33a90fa2e'
), lists as (
    select order_id, fact, list(text order by text) as texts from facts where text is not null group by order_id, fact
)
select order_id,
    exists (select 1 from order_elements e where e.order_id = o.order_id and e.status = 1) as is_open,
    coalesce(max(texts) filter (fact = 'labels'), []) as labels,
    coalesce(max(texts) filter (fact = 'branches'), []) as branches,
    coalesce(max(texts) filter (fact = 'authors'), []) as authors,
    coalesce(max(texts) filter (fact = 'statuses'), []) as statuses,
    coalesce(max(texts) filter (fact = 'products'), []) as products,
    coalesce(max(texts) filter (fact = 'receipts'), []) as receipts,
    coalesce(max(texts) filter (fact = 'assignees'), []) as assignees,
    (select max(timestamp) from order_logs l where l.order_id = o.order_id) as last_change,
    (select count(*) from (select distinct timestamp, status from notification_logs n where n.order_id = o.order_id)) as n_alerts
from orders o left join lists using (order_id)
group by order_id
