with req as (
  select request_id, start_date, end_date, granularity, unnest(list_distinct(customer_groups)) as grp
  from panel_requests
  where start_date is not null and end_date is not null and end_date >= start_date
    and customer_groups is not null and len(customer_groups) > 0
)
select request_id, bucket, strftime(bucket, '%d-%m-%Y') as label,
  sum(P1_raised)::bigint as P1_raised, sum(P2_raised)::bigint as P2_raised, sum(P3_raised)::bigint as P3_raised, sum(P4_raised)::bigint as P4_raised
from (
  select r.request_id, case r.granularity when 'week' then date_trunc('week', d.clean_date)::date
                                       when 'month' then date_trunc('month', d.clean_date)::date
                                       else d.clean_date end as bucket, d.*
  from req r join daily_store d on d.customer_company_group = r.grp and d.month_year between r.start_date and r.end_date
) group by request_id, bucket
