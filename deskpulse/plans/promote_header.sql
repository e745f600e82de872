with h as (
  select path, sheet, min(row_idx) filter (where cells[4] is not null) as header_row_idx from sheet_rows group by path, sheet
), hw as (
  select h.*, (select len(r.cells) from sheet_rows r where r.path = h.path and r.sheet = h.sheet and r.row_idx = h.header_row_idx limit 1)::int as header_width from h
)
select hw.path, hw.sheet, hw.header_row_idx, hw.header_width,
  count(r.row_idx) filter (where r.row_idx > hw.header_row_idx and len(list_filter(r.cells, lambda x: x is not null and x <> '')) > 0)::bigint as data_rows,
  count(r.row_idx) filter (where r.row_idx > hw.header_row_idx and len(list_filter(r.cells, lambda x: x is not null and x <> '')) = 0)::bigint as blank_rows
from hw join sheet_rows r on r.path = hw.path and r.sheet = hw.sheet
group by hw.path, hw.sheet, hw.header_row_idx, hw.header_width
