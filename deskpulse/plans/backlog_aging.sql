with a as (
  select priority, floor((epoch(timestamp '2021-01-01 00:00:00') - epoch(creation_tstamp)) / 86400) as age
  from incident_store where backlog_indicator = 'backlog'
), b as (
  select priority, case when age <= 7 then '0-7' when age <= 30 then '8-30' when age <= 90 then '31-90'
                        when age <= 365 then '91-365' else '366+' end as band from a
), g as (select priority, band, count(*)::bigint as incidents from b group by 1, 2)
select priority, band, incidents, (case when sum(incidents) over (partition by priority) <> 0 then ((2 * (incidents) * 10000 + (sum(incidents) over (partition by priority))) // (2 * (sum(incidents) over (partition by priority))))::double / 100 end) as pct_of_priority from g
