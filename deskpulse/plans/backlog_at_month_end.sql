with b as (select min(month_year_opened) as lo, max(month_year_opened) as hi from incident_store),
months as (select unnest(generate_series(lo::timestamp, hi::timestamp, interval 1 month))::date as month from b)
select m.month, i.priority, count(distinct i.incident_code)::bigint as open_incidents, min(i.creation_tstamp) as oldest_open
from months m join incident_store i
  on i.creation_tstamp < (m.month + interval 1 month)
 and (i.backlog_indicator = 'backlog' or i.resolution_tstamp >= (m.month + interval 1 month))
group by m.month, i.priority
