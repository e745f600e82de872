with req as (
  select request_id, start_date, end_date, granularity, unnest(list_distinct(customer_groups)) as grp
  from panel_requests
  where start_date is not null and end_date is not null and end_date >= start_date
    and customer_groups is not null and len(customer_groups) > 0
)
, g as (
  select r.request_id, case i.priority when 'Crítica' then 'Critical' when 'Alta' then 'High' when 'Media' then 'Medium' when 'Baja' then 'Low' end as priority, count(distinct i.incident_code)::bigint as total_incidents,
    count(*) filter (where i.sla_met) as m, count(*) filter (where not i.sla_met) as x
  from req r join incident_store i on i.customer_company_group = r.grp and i.month_year_closed between r.start_date and r.end_date
  where i.backlog_indicator = 'closed'
  group by 1, 2
)
select request_id, priority, total_incidents,
  case when m > 0 then (case when total_incidents <> 0 then ((2 * (m) * 1000000 + (total_incidents)) // (2 * (total_incidents)))::double / 10000 end) end as SLA_met_vals,
  case when x > 0 then (case when total_incidents <> 0 then ((2 * (x) * 1000000 + (total_incidents)) // (2 * (total_incidents)))::double / 10000 end) else 0.0 end as SLA_not_met_vals
from g
