select name, total_incidents, row_number() over (order by total_incidents desc, name asc)::int as position,
  P1_raised, P2_raised, P3_raised, P4_raised from (
  select name, sum(total_incidents)::bigint as total_incidents, sum(P1_raised)::bigint as P1_raised, sum(P2_raised)::bigint as P2_raised,
         sum(P3_raised)::bigint as P3_raised, sum(P4_raised)::bigint as P4_raised
  from (select bucket, strftime(bucket, '%d-%m-%Y') as clean_date, name, total_incidents,
  row_number() over (order by bucket, name nulls first)::int as position, P1_raised, P2_raised, P3_raised, P4_raised from (
  select date_trunc('week', clean_date)::date as bucket, inc_type as name,
    count(distinct incident_code)::bigint as total_incidents,
    count(*) filter (where priority = 'Crítica')::bigint as P1_raised,
    count(*) filter (where priority = 'Alta')::bigint as P2_raised,
    count(*) filter (where priority = 'Media')::bigint as P3_raised,
    count(*) filter (where priority = 'Baja')::bigint as P4_raised
  from incident_store where customer_company_group is not null and month_year_opened between date '2019-07-01' and date '2020-06-15' group by 1, 2)) where name is not null group by name)
