with t as (
  select sum(total_raised)::bigint as total_raised, sum(P1_raised)::bigint as P1_raised, sum(P2_raised)::bigint as P2_raised,
         sum(P3_raised)::bigint as P3_raised, sum(P4_raised)::bigint as P4_raised
  from daily_store where customer_company_group is not null and month_year between date '2019-07-01' and date '2020-06-15'
)
select 'total_raised' as key, total_raised as value, 1 as position from t union all
select 'P1_raised', P1_raised, 2 from t union all
select 'P2_raised', P2_raised, 3 from t union all
select 'P3_raised', P3_raised, 4 from t union all
select 'P4_raised', P4_raised, 5 from t
