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
select path, case when sheet = 'MONTHLY INCIDENTS CLOSED' then 'closed' else 'backlog' end as backlog_indicator, row_idx, (case when cells[1] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[1] end) as incident_code, (case when cells[2] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[2] end) as customer_company_group, (case when cells[3] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[3] end) as customer_company, (case when cells[4] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[4] end) as creation_tstamp, (case when cells[5] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[5] end) as resolution_tstamp, (case when cells[6] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[6] end) as incident_status, (case when cells[7] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[7] end) as incident_description, (case when cells[8] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[8] end) as support_group, (case when cells[9] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[9] end) as tower_group, (case when cells[10] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[10] end) as domain_group, (case when cells[11] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[11] end) as priority, (case when cells[12] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[12] end) as resolution_description, (case when cells[13] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[13] end) as assigned_organization, (case when cells[14] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[14] end) as inc_category, (case when cells[15] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[15] end) as last_mod_date, (case when cells[16] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[16] end) as inc_type, (case when cells[17] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[17] end) as inc_element, (case when cells[18] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[18] end) as aging_days, (case when cells[19] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[19] end) as client_loc, (case when cells[20] in ('', 'N/A', 'NA', 'NULL', '#N/A', 'n/a', 'nan', 'null', 'None') then null else cells[20] end) as client_dept from dr where sheet in ('MONTHLY INCIDENTS CLOSED', 'MONTHLY INCIDENTS BACKLOG') and len(cells) = 20
