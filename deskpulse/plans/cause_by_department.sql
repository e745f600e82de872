with g as (select coalesce(department_name, 'No Department Specified') as name, inc_type as cause, count(*)::bigint as incidents from incident_store group by 1, 2)
select name, cause, incidents, (case when sum(incidents) over (partition by name) <> 0 then ((2 * (incidents) * 10000 + (sum(incidents) over (partition by name))) // (2 * (sum(incidents) over (partition by name))))::double / 100 end) as pct_of_department from g
