with req as (
  select request_id, start_date, end_date, granularity, unnest(list_distinct(customer_groups)) as grp
  from panel_requests
  where start_date is not null and end_date is not null and end_date >= start_date
    and customer_groups is not null and len(customer_groups) > 0
)
select r.request_id, case i.priority when 'Crítica' then 'Critical' when 'Alta' then 'High' when 'Media' then 'Medium' when 'Baja' then 'Low' end as priority,
  case when i.sla_met then 'SLA met' when not i.sla_met then 'SLA not met' end as sla_indicator,
  coalesce((case when count(i.time_to_resolution) <> 0 then sign(sum(i.time_to_resolution)) * ((2 * abs(sum(i.time_to_resolution)) * 100 + (count(i.time_to_resolution))) // (2 * (count(i.time_to_resolution))))::double / 100 end), 0.0) as mttr
from req r join incident_store i on i.customer_company_group = r.grp and i.month_year_closed between r.start_date and r.end_date
where i.backlog_indicator = 'closed'
group by 1, 2, 3
