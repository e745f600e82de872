with v as (
  select customer_company_group as variant, 1 as s, 0 as d from incident_store where customer_company_group is not null
  union all select customer_company_group, 0, 1 from daily_store where customer_company_group is not null
), g as (
  select variant, lower(regexp_replace(variant, '^\s+|\s+$', '', 'g')) as normalized, sum(s)::bigint as store_rows, sum(d)::bigint as daily_rows
  from v group by variant
)
select normalized, variant, store_rows, daily_rows from g
where normalized in (select normalized from g group by normalized having count(*) >= 2)
