-- Reference result of the future_dated_rows job, for DuckDB over the raw tables as views.
SELECT athlete_id, date, exercise, entered_at,
       CAST(date - CAST(timezone('UTC', entered_at) AS DATE) AS INTEGER) AS days_ahead
FROM workout_sets
WHERE date > CAST(timezone('UTC', entered_at) AS DATE)
