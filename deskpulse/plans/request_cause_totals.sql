with req as (
  select request_id, start_date, end_date, granularity, unnest(list_distinct(customer_groups)) as grp
  from panel_requests
  where start_date is not null and end_date is not null and end_date >= start_date
    and customer_groups is not null and len(customer_groups) > 0
)
, g as (
  select r.request_id, i.inc_type as name,
    count(distinct i.incident_code)::bigint as total_incidents,
    count(*) filter (where i.priority = 'Crítica')::bigint as P1_raised,
    count(*) filter (where i.priority = 'Alta')::bigint as P2_raised,
    count(*) filter (where i.priority = 'Media')::bigint as P3_raised,
    count(*) filter (where i.priority = 'Baja')::bigint as P4_raised
  from req r join incident_store i on i.customer_company_group = r.grp and i.month_year_opened between r.start_date and r.end_date
  where i.inc_type is not null
  group by 1, 2
)
select request_id, name, total_incidents, row_number() over (partition by request_id order by total_incidents desc, name asc)::int as rank,
  P1_raised, P2_raised, P3_raised, P4_raised from g
