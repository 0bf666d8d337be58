-- Reference result of the set_log job, for DuckDB over the raw tables as views.
WITH stg AS (
    SELECT athlete_id,
           date AS logged_date,
           lower(trim(day_type, ' ')) AS day_type,
           lower(trim(exercise, ' ')) AS exercise,
           lower(trim(side, ' ')) AS side,
           set_number,
           weight_lbs,
           reps,
           lower(trim(exercise, ' ')) IN ('single arm row', 'preacher curl', 'lateral raise',
                                          'tricep extension', 'calf raise') AS is_unilateral,
           CASE WHEN lower(trim(exercise, ' ')) = 'incline chest press' THEN 1 ELSE 2 END AS expected_sets,
           weight_lbs * reps AS set_volume_lbs
    FROM workout_sets
    WHERE date IS NOT NULL AND exercise IS NOT NULL AND set_number IS NOT NULL
)
SELECT athlete_id, strftime(logged_date, '%Y-%m-%d') AS date, day_type, exercise, side, set_number, weight_lbs, reps,
       set_volume_lbs AS volume
FROM stg
WHERE day_type = 'push'
  AND (contains(exercise, lower('LEFT')) OR coalesce(contains(side, lower('LEFT')), FALSE))
