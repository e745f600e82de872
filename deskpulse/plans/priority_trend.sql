select bucket, strftime(bucket, '%d-%m-%Y') as clean_date, row_number() over (order by bucket)::int as position,
  P1_raised, P2_raised, P3_raised, P4_raised from (
  select date_trunc('week', clean_date)::date as bucket, sum(P1_raised)::bigint as P1_raised, sum(P2_raised)::bigint as P2_raised,
         sum(P3_raised)::bigint as P3_raised, sum(P4_raised)::bigint as P4_raised
  from daily_store where customer_company_group is not null and month_year between date '2019-07-01' and date '2020-06-15' group by 1)
