select isodow(creation_tstamp)::int as weekday, hour(creation_tstamp)::int as hour, priority, count(*)::bigint as incidents
from incident_store group by 1, 2, 3
