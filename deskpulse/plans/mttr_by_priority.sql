select case priority when 'Crítica' then 'Critical' when 'Alta' then 'High' when 'Media' then 'Medium' when 'Baja' then 'Low' end as priority, case priority when 'Crítica' then 1 when 'Alta' then 2 when 'Media' then 3 when 'Baja' then 4 end::int as priority_rank,
  case when sla_met then 'SLA met' when not sla_met then 'SLA not met' end as sla_indicator,
  coalesce((case when count(time_to_resolution) <> 0 then sign(sum(time_to_resolution)) * ((2 * abs(sum(time_to_resolution)) * 100 + (count(time_to_resolution))) // (2 * (count(time_to_resolution))))::double / 100 end), 0.0) as mttr
from incident_store where backlog_indicator = 'closed' and customer_company_group is not null and month_year_closed between date '2019-07-01' and date '2020-06-15'
group by 1, 2, 3
