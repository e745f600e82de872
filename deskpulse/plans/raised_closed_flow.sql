select month, customer_company_group, sum(o)::bigint as opened, sum(c)::bigint as closed, (sum(o) - sum(c))::bigint as net from (
  select month_year_opened as month, customer_company_group, 1 as o, 0 as c from incident_store
  union all
  select month_year_closed, customer_company_group, 0, case when backlog_indicator = 'closed' then 1 else 0 end
  from incident_store where month_year_closed is not null
) group by month, customer_company_group
