-- Reference result of the duplicate_sets job, for DuckDB over the raw tables as views.
SELECT athlete_id, date, day_type, exercise, side, set_number, weight_lbs, reps, entered_at, count(*) AS copies
FROM workout_sets
GROUP BY ALL
HAVING count(*) > 1
