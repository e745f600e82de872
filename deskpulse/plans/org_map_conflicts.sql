with org_hdr as (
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
)
select department_code, count(*)::bigint as listings, count(distinct department_name)::bigint as distinct_paths,
  first(department_name order by row_idx asc) as first_path, first(department_name order by row_idx desc) as kept_path
from org_l group by department_code having count(*) >= 2
