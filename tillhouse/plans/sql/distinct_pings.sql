SELECT *
FROM named_pings
WHERE zip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zip, lat, lng, spelling, raw_state ORDER BY line_no) = 1
