with req as (
  select request_id, start_date, end_date, granularity, unnest(list_distinct(customer_groups)) as grp
  from panel_requests
  where start_date is not null and end_date is not null and end_date >= start_date
    and customer_groups is not null and len(customer_groups) > 0
),
raised as (
  select request_id, total_raised, P1_raised, P2_raised, P3_raised, P4_raised,
         case granularity when 'week' then date_trunc('week', clean_date) when 'month' then date_trunc('month', clean_date)
                          else clean_date end::date as bucket
  from req r join daily_store d on d.customer_company_group = r.grp and d.month_year between r.start_date and r.end_date
),
closed as (
  select request_id, case priority when 'Crítica' then 'Critical' when 'Alta' then 'High' when 'Media' then 'Medium' when 'Baja' then 'Low' end as name,
         case priority when 'Crítica' then 1 when 'Alta' then 2 when 'Media' then 3 when 'Baja' then 4 end as rank,
         incident_code, sla_met, time_to_resolution as hours
  from req r join incident_store i on i.customer_company_group = r.grp and i.month_year_closed between r.start_date and r.end_date
  where backlog_indicator = 'closed'
),
opened as (
  select request_id, incident_code, priority, inc_type, coalesce(department_name, 'No Department Specified') as department,
         case granularity when 'week' then date_trunc('week', clean_date) when 'month' then date_trunc('month', clean_date)
                          else clean_date end::date as bucket
  from req r join incident_store i on i.customer_company_group = r.grp and i.month_year_opened between r.start_date and r.end_date
),
named as (
  select 'department' as kind, department as name, * from opened
  union all
  select 'cause', inc_type, * from opened
),
-- One row per entry, with the columns that put a panel's entries in order.
entries as (
  select request_id, 'summary_data' as panel, k.place as first, null as second, null::date as bucket, k.name as name,
         [case k.place when 1 then t when 2 then p1 when 3 then p2 when 4 then p3 else p4 end::double] as vals
  from (select p.request_id, sum(total_raised) t, sum(P1_raised) p1, sum(P2_raised) p2, sum(P3_raised) p3, sum(P4_raised) p4
        from panel_requests p left join raised using (request_id) group by all),
       (values (1, 'total_raised'), (2, 'P1_raised'), (3, 'P2_raised'), (4, 'P3_raised'), (5, 'P4_raised')) k(place, name)
  union all
  select request_id, 'raised_TS_prio', epoch(bucket), null, bucket, null,
         [sum(P1_raised)::double, sum(P2_raised)::double, sum(P3_raised)::double, sum(P4_raised)::double]
  from raised group by request_id, bucket
  union all
  select p.request_id, 'mttr_data', k.rank, null, null, k.name,
         [case when count(*) filter (where sla_met) > 0 then coalesce(round(avg(hours) filter (where sla_met), 2), 0) end,
          case when count(*) filter (where not sla_met) > 0 then coalesce(round(avg(hours) filter (where not sla_met), 2), 0)
               when k.rank = 1 then 0 end]
  from panel_requests p cross join (values (1, 'Critical'), (2, 'High'), (3, 'Medium'), (4, 'Low')) k(rank, name)
  left join closed c on c.request_id = p.request_id and c.name = k.name group by p.request_id, k.rank, k.name
  union all
  select request_id, 'mttr_perc', count(distinct incident_code), rank::varchar, null, name,
         [case when count(*) filter (where sla_met) > 0 then round(100.0 * count(*) filter (where sla_met) / count(distinct incident_code), 4) end,
          round(100.0 * count(*) filter (where not sla_met) / count(distinct incident_code), 4)]
  from closed group by request_id, rank, name
  union all
  select request_id, kind || '_raised_TS', epoch(bucket), name, bucket, name, [count(distinct incident_code)::double]
  from named group by request_id, kind, bucket, name
  union all
  select request_id, kind || '_raised_total', -count(distinct incident_code), name, null, name,
         [count(distinct incident_code)::double, count(*) filter (where priority = 'Crítica')::double,
          count(*) filter (where priority = 'Alta')::double, count(*) filter (where priority = 'Media')::double,
          count(*) filter (where priority = 'Baja')::double]
  from named where kind = 'department' or name is not null group by request_id, kind, name
),
packed as (
  select request_id, panel, list({'bucket': bucket, 'name': name, 'vals': vals} order by first, second nulls first) as entries
  from entries group by all
)
select p.request_id, k.panel, coalesce(entries, []) as entries
from panel_requests p cross join (values ('summary_data'), ('raised_TS_prio'), ('mttr_data'), ('mttr_perc'), ('department_raised_TS'),
  ('department_raised_total'), ('cause_raised_TS'), ('cause_raised_total')) k(panel)
left join packed on packed.request_id = p.request_id and packed.panel = k.panel
