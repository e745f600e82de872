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
r0 as (
  select path, modified, (case when cells[1] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[1] end) as code, (case when cells[2] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[2] end) as grp, ((case when regexp_full_match((case when cells[4] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[4] end), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} +[0-9]{1,2}:[0-9]{1,2}') then try_strptime(regexp_replace((case when cells[4] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[4] end), ' +', ' ', 'g'), '%d/%m/%Y %H:%M') end))::date as clean_date, (case when cells[11] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[11] end) as priority
  from dr where sheet = 'MONTHLY INCIDENTS RAISED' and len(cells) = 21
), daily as (
  select path, modified, date_trunc('month', clean_date)::date as month_year, clean_date,
         grp as customer_company_group, count(code)::bigint as total_raised,
         count(*) filter (where priority = 'Crítica')::bigint as P1_raised,
         count(*) filter (where priority = 'Alta')::bigint as P2_raised,
         count(*) filter (where priority = 'Media')::bigint as P3_raised,
         count(*) filter (where priority = 'Baja')::bigint as P4_raised
  from r0 where clean_date is not null and grp is not null
  group by path, modified, clean_date, grp
)
select clean_date, customer_company_group, count(distinct path)::bigint as reports,
  min(total_raised) as min_total, max(total_raised) as max_total,
  first(total_raised order by modified desc, path asc) as kept_total
from daily group by clean_date, customer_company_group
having count(distinct path) >= 2 and min(total_raised) <> max(total_raised)
