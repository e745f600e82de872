with g as (
  select date_trunc('week', resolution_tstamp)::date as bucket, count(distinct incident_code)::bigint as closed_incidents,
         count(*) filter (where sla_met)::bigint as met, count(*) filter (where not sla_met)::bigint as missed
  from incident_store where backlog_indicator = 'closed' and customer_company_group is not null and month_year_closed between date '2019-07-01' and date '2020-06-15' group by 1
)
select bucket, strftime(bucket, '%d-%m-%Y') as label, row_number() over (order by bucket nulls first)::int as position,
  closed_incidents, met, missed, case when met > 0 then (case when closed_incidents <> 0 then ((2 * (met) * 1000000 + (closed_incidents)) // (2 * (closed_incidents)))::double / 10000 end) end as met_pct
from g
