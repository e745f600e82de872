with g as (
  select case priority when 'Crítica' then 'Critical' when 'Alta' then 'High' when 'Media' then 'Medium' when 'Baja' then 'Low' end as priority, case priority when 'Crítica' then 1 when 'Alta' then 2 when 'Media' then 3 when 'Baja' then 4 end as prank,
         count(distinct incident_code)::bigint as total_incidents,
         count(*) filter (where sla_met) as m, count(*) filter (where not sla_met) as x
  from incident_store where backlog_indicator = 'closed' and customer_company_group is not null and month_year_closed between date '2019-07-01' and date '2020-06-15' group by 1, 2
)
select priority, total_incidents,
  case when m > 0 then (case when total_incidents <> 0 then ((2 * (m) * 1000000 + (total_incidents)) // (2 * (total_incidents)))::double / 10000 end) end as SLA_met_vals,
  case when x > 0 then (case when total_incidents <> 0 then ((2 * (x) * 1000000 + (total_incidents)) // (2 * (total_incidents)))::double / 10000 end) else 0.0 end as SLA_not_met_vals,
  row_number() over (order by total_incidents, prank)::int as position
from g
