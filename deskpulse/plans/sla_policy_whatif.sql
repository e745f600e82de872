with g as (
  select month_year_closed, priority, count(*)::bigint as closed_incidents,
    count(*) filter (where time_to_resolution <= sla_threshold)::bigint as met_now,
    count(*) filter (where time_to_resolution <= case priority when 'Crítica' then 2 when 'Alta' then 6 when 'Media' then 72 when 'Baja' then 240 end)::bigint as met_candidate
  from incident_store where backlog_indicator = 'closed' and time_to_resolution is not null group by 1, 2
)
select *, (case when closed_incidents <> 0 then ((2 * (met_now) * 1000000 + (closed_incidents)) // (2 * (closed_incidents)))::double / 10000 end) as pct_now, (case when closed_incidents <> 0 then ((2 * (met_candidate) * 1000000 + (closed_incidents)) // (2 * (closed_incidents)))::double / 10000 end) as pct_candidate from g
