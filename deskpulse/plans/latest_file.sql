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
)
select path, timezone('UTC', modified) as modified from st where status = 'ok' order by modified desc, path asc limit 1
