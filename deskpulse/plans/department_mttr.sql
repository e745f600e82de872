select coalesce(department_name, 'No Department Specified') as name, priority, count(*)::bigint as closed_incidents,
  (case when count(*) <> 0 then sign(sum(time_to_resolution)) * ((2 * abs(sum(time_to_resolution)) * 100 + (count(*))) // (2 * (count(*))))::double / 100 end) as mttr, max(time_to_resolution) as max_hours
from incident_store where backlog_indicator = 'closed' and time_to_resolution is not null
group by 1, 2
