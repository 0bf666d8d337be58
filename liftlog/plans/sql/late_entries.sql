-- Reference result of the late_entries job, for DuckDB over the raw tables as views.
SELECT athlete_id, count(*) AS dated_rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', entered_at) AS DATE) >= date + 2) AS late_rows,
       CAST(max(CAST(timezone('UTC', entered_at) AS DATE) - date)
            FILTER (WHERE CAST(timezone('UTC', entered_at) AS DATE) >= date + 2) AS INTEGER) AS max_lag_days
FROM workout_sets WHERE date IS NOT NULL
GROUP BY athlete_id
