SELECT
    *,
    first(state) OVER (PARTITION BY city ORDER BY ping_count DESC, state) AS usual_state,
    max(ping_count) OVER (PARTITION BY city) AS usual_pings
FROM (
    SELECT city, raw_state AS state, count(*) AS ping_count
    FROM named_pings
    WHERE city IS NOT NULL AND raw_state IS NOT NULL
    GROUP BY ALL
)
QUALIFY state != usual_state
