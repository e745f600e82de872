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
)
select incident_code,
  count(*) filter (where sheet = 'MONTHLY INCIDENTS RAISED')::bigint as raised_rows,
  count(*) filter (where sheet = 'MONTHLY INCIDENTS BACKLOG')::bigint as backlog_rows,
  count(*) filter (where sheet = 'MONTHLY INCIDENTS CLOSED')::bigint as closed_rows,
  count(distinct path)::bigint as reports, timezone('UTC', min(modified)) as first_seen, timezone('UTC', max(modified)) as last_seen
from (select path, modified, sheet, (case when cells[1] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[1] end) as incident_code from dr) where incident_code is not null group by incident_code
