with idx as (
  select path, sheet, min(row_idx) filter (where cells[4] is not null) as header_row_idx
  from sheet_rows group by path, sheet
),
st as (
  select f.path, f.modified, f.size_bytes,
         case when f.size_bytes = 0 then 'empty'
              when not ends_with(f.path, '.xlsx') then 'wrong_format'
              when coalesce(p.report_sheets, 0) < 3 then 'missing_sheets'
              else 'ok' end as status,
         coalesce(p.sheets_found, 0)::int as sheets_found
  from report_files f left join (
    select path, count(*) as sheets_found,
           count(*) filter (where sheet in ('MONTHLY INCIDENTS CLOSED', 'MONTHLY INCIDENTS BACKLOG', 'MONTHLY INCIDENTS RAISED')) as report_sheets
    from idx group by path) p on p.path = f.path
),
dr as (
  select r.path, st.modified, r.sheet, r.row_idx, r.cells
  from sheet_rows r
  join idx on idx.path = r.path and idx.sheet = r.sheet
  join st on st.path = r.path
  where st.status = 'ok' and r.sheet in ('MONTHLY INCIDENTS CLOSED', 'MONTHLY INCIDENTS BACKLOG', 'MONTHLY INCIDENTS RAISED')
    and idx.header_row_idx is not null and r.row_idx > idx.header_row_idx
    and len(list_filter(r.cells, lambda x: x is not null and x <> '')) > 0
),
org_hdr as (
  select row_idx as hidx, list_position(cells, 'Departamento Código') as cpos,
         list_position(cells, 'Ruta Departamentos - Desc.2') as ppos
  from org_map_rows order by row_idx limit 1
), org_l as (
  select o.row_idx, o.cells[h.cpos] as department_code, o.cells[h.ppos] as department_name
  from org_map_rows o, org_hdr h
  where o.row_idx > h.hidx and o.cells[h.cpos] is not null
), org as (
  select department_code, department_name from org_l
  qualify row_number() over (partition by department_code order by row_idx desc) = 1
),
f0 as (
  select path, modified, sheet, row_idx, (case when cells[1] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[1] end) as incident_code, (case when cells[2] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[2] end) as grp,
         (case when regexp_full_match((case when cells[4] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[4] end), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} +[0-9]{1,2}:[0-9]{1,2}') then try_strptime(regexp_replace((case when cells[4] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[4] end), ' +', ' ', 'g'), '%d/%m/%Y %H:%M') end) as created, (case when regexp_full_match((case when cells[5] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[5] end), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} +[0-9]{1,2}:[0-9]{1,2}') then try_strptime(regexp_replace((case when cells[5] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[5] end), ' +', ' ', 'g'), '%d/%m/%Y %H:%M') end) as resolved, (case when cells[11] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[11] end) as priority,
         (case when cells[16] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[16] end) as inc_type, (case when cells[20] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[20] end) as dept
  from dr where sheet in ('MONTHLY INCIDENTS CLOSED', 'MONTHLY INCIDENTS BACKLOG') and len(cells) = 20
), f1 as (
  select *, string_split(replace(dept, ')', ' ('), ' (') as parts
  from f0
  where incident_code is not null and created is not null
    and priority in ('Crítica', 'Alta', 'Media', 'Baja')
), facts as (
  select f1.path, f1.modified, f1.row_idx, f1.incident_code, f1.created::date as clean_date,
         date_trunc('month', f1.created)::date as month_year_opened,
         date_trunc('month', f1.resolved)::date as month_year_closed,
         f1.grp as customer_company_group, org.department_name,
         f1.parts[2] as department_code, f1.parts[1] as department_desc,
         f1.created as creation_tstamp, f1.resolved as resolution_tstamp, f1.priority, f1.inc_type,
         floor((epoch(f1.resolved) - epoch(f1.created)) / 3600)::bigint as time_to_resolution,
         (case f1.priority when 'Crítica' then 4 when 'Alta' then 8 when 'Media' then 120 when 'Baja' then 360 end)::int as sla_threshold,
         floor((epoch(f1.resolved) - epoch(f1.created)) / 3600)
           <= (case f1.priority when 'Crítica' then 4 when 'Alta' then 8 when 'Media' then 120 when 'Baja' then 360 end) as sla_met,
         case when f1.sheet = 'MONTHLY INCIDENTS CLOSED' then 'closed' else 'backlog' end as backlog_indicator
  from f1 left join org on org.department_code = f1.parts[2]
),
win as (
  select * from facts
  qualify row_number() over (partition by incident_code
    order by modified desc, path asc, case backlog_indicator when 'closed' then 0 else 1 end, row_idx desc) = 1
),
merged as (
  select incident_code, clean_date, month_year_opened, month_year_closed, customer_company_group, department_name, department_code, department_desc, creation_tstamp, resolution_tstamp, priority, inc_type, time_to_resolution, sla_threshold, sla_met, backlog_indicator from incident_store s
  where not exists (select 1 from win w where w.incident_code = s.incident_code)
  union all
  select incident_code, clean_date, month_year_opened, month_year_closed, customer_company_group, department_name, department_code, department_desc, creation_tstamp, resolution_tstamp, priority, inc_type, time_to_resolution, sla_threshold, sla_met, backlog_indicator from win
)
select incident_code, customer_company_group, priority, department_name, creation_tstamp,
  floor((epoch(timestamp '2024-01-01 00:00:00') - epoch(creation_tstamp)) / 3600)::bigint as hours_open, sla_threshold,
  floor((epoch(timestamp '2024-01-01 00:00:00') - epoch(creation_tstamp)) / 3600) > sla_threshold as over_sla
from merged where backlog_indicator = 'backlog'
