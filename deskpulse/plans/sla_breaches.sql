select incident_code, customer_company_group, priority, department_name, time_to_resolution, sla_threshold,
  (time_to_resolution - sla_threshold)::bigint as hours_over, month_year_closed
from incident_store where backlog_indicator = 'closed' and sla_met = false
