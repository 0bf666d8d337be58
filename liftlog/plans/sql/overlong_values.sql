-- Reference result of the overlong_values job, for DuckDB over the raw tables as views.
SELECT athlete_id, date, entered_at, column_name, CAST(len AS INTEGER) AS length FROM (
    SELECT athlete_id, date, entered_at, 'day_type' AS column_name, length(day_type) AS len, 20 AS lim FROM workout_sets
    UNION ALL SELECT athlete_id, date, entered_at, 'exercise', length(exercise), 100 FROM workout_sets
    UNION ALL SELECT athlete_id, date, entered_at, 'side', length(side), 10 FROM workout_sets
) v WHERE len > lim
