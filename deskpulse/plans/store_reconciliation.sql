select month, customer_company_group, sum(r)::bigint as daily_raised, sum(o)::bigint as store_opened, (sum(r) - sum(o))::bigint as diff from (
  select month_year as month, customer_company_group, total_raised as r, 0 as o from daily_store
  union all
  select month_year_opened, customer_company_group, 0, 1 from incident_store
) where customer_company_group is not null group by 1, 2
