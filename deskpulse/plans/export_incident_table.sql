select incident_code, strftime(clean_date, '%Y-%m-%d') as clean_date, strftime(month_year_opened, '%Y-%m-%d') as month_year_opened,
  strftime(month_year_closed, '%Y-%m-%d') as month_year_closed, customer_company_group, department_name, department_code, department_desc,
  strftime(creation_tstamp, '%Y-%m-%d %H:%M:%S') as creation_tstamp, strftime(resolution_tstamp, '%Y-%m-%d %H:%M:%S') as resolution_tstamp,
  priority, inc_type, time_to_resolution, sla_threshold, sla_met, backlog_indicator from incident_store
