select month_year_opened,
  coalesce(case when strpos(department_name, ' > ') > 0 then substr(department_name, 1, strpos(department_name, ' > ') - 1) else department_name end,
           'No Department Specified') as top_unit,
  count(*)::bigint as incidents, count(*) filter (where sla_met = false)::bigint as breached
from incident_store group by 1, 2
