select coalesce(department_name, 'No Department Specified') as name, priority, count(*)::bigint as closed_incidents,
  count(*) filter (where sla_met)::bigint as met, (case when count(*) <> 0 then ((2 * (count(*) filter (where sla_met)) * 1000000 + (count(*))) // (2 * (count(*))))::double / 10000 end) as met_pct
from incident_store where backlog_indicator = 'closed' and sla_met is not null group by 1, 2
