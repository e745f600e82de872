with g as (select customer_company_group, priority, count(*)::bigint as incidents from incident_store group by 1, 2)
select customer_company_group, priority, incidents, (case when sum(incidents) over (partition by customer_company_group) <> 0 then ((2 * (incidents) * 10000 + (sum(incidents) over (partition by customer_company_group))) // (2 * (sum(incidents) over (partition by customer_company_group))))::double / 100 end) as pct from g
