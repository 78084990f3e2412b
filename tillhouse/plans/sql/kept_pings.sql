SELECT * FROM distinct_pings WHERE inside
