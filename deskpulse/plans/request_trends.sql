with req as (
  select request_id, start_date, end_date, granularity, unnest(list_distinct(customer_groups)) as grp
  from panel_requests
  where start_date is not null and end_date is not null and end_date >= start_date
    and customer_groups is not null and len(customer_groups) > 0
),
opened as (
  select r.request_id, incident_code, priority, inc_type, coalesce(department_name, 'No Department Specified') as department,
         case granularity when 'week' then date_trunc('week', clean_date) when 'month' then date_trunc('month', clean_date)
                          else clean_date end::date as bucket
  from req r join incident_store i on i.customer_company_group = r.grp and i.month_year_opened between r.start_date and r.end_date
),
named as (
  select request_id, 'department' as dimension, bucket, department as name, incident_code, priority from opened
  union all
  select request_id, 'cause', bucket, inc_type, incident_code, priority from opened
)
select request_id, dimension, bucket, name, strftime(bucket, '%d-%m-%Y') as label, count(distinct incident_code) as total_incidents,
       count(*) filter (where priority = 'Crítica') as P1_raised, count(*) filter (where priority = 'Alta') as P2_raised,
       count(*) filter (where priority = 'Media') as P3_raised, count(*) filter (where priority = 'Baja') as P4_raised
from named group by all
