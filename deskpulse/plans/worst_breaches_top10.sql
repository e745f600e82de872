select priority, rank, incident_code, hours_over, customer_company_group from (
  select priority, row_number() over (partition by priority order by time_to_resolution - sla_threshold desc, incident_code asc)::int as rank,
         incident_code, (time_to_resolution - sla_threshold)::bigint as hours_over, customer_company_group
  from incident_store where backlog_indicator = 'closed' and sla_met = false) where rank <= 10
