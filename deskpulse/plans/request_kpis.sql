with req as (
  select request_id, start_date, end_date, granularity, unnest(list_distinct(customer_groups)) as grp
  from panel_requests
  where start_date is not null and end_date is not null and end_date >= start_date
    and customer_groups is not null and len(customer_groups) > 0
)
, s as (
  select r.request_id, sum(d.total_raised)::bigint as total_raised, sum(d.P1_raised)::bigint as P1_raised,
         sum(d.P2_raised)::bigint as P2_raised, sum(d.P3_raised)::bigint as P3_raised, sum(d.P4_raised)::bigint as P4_raised
  from req r join daily_store d on d.customer_company_group = r.grp and d.month_year between r.start_date and r.end_date
  group by r.request_id
)
select p.request_id, s.total_raised, s.P1_raised, s.P2_raised, s.P3_raised, s.P4_raised
from panel_requests p left join s on s.request_id = p.request_id
