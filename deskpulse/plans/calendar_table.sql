select d::date as date, date_trunc('week', d)::date as week_date, date_trunc('month', d)::date as month_date
from (select unnest(generate_series(min(clean_date)::timestamp, max(clean_date)::timestamp, interval 1 day)) as d from incident_store)
