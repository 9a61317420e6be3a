SELECT * FROM distinct_clicks
