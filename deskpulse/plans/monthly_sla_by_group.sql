select month_year_closed, customer_company_group, case priority when 'Crítica' then 'Critical' when 'Alta' then 'High' when 'Media' then 'Medium' when 'Baja' then 'Low' end as priority,
  count(distinct incident_code)::bigint as closed_incidents,
  count(*) filter (where sla_met)::bigint as met, count(*) filter (where not sla_met)::bigint as missed,
  (case when count(distinct incident_code) <> 0 then ((2 * (count(*) filter (where sla_met)) * 1000000 + (count(distinct incident_code))) // (2 * (count(distinct incident_code))))::double / 10000 end) as met_pct
from incident_store where backlog_indicator = 'closed' and month_year_closed is not null
group by month_year_closed, customer_company_group, case priority when 'Crítica' then 'Critical' when 'Alta' then 'High' when 'Media' then 'Medium' when 'Baja' then 'Low' end
