-- Reference result of the compliance_by_exercise job, for DuckDB over the raw tables as views.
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
),
sess AS (
    SELECT athlete_id, logged_date, day_type, exercise, side, is_unilateral, expected_sets,
           count(*) AS sets_completed,
           sum(reps) AS total_reps,
           max(weight_lbs) AS max_weight_lbs,
           CASE WHEN count(weight_lbs) = 0 THEN NULL
                WHEN sum(weight_lbs) >= 0
                THEN ((2 * CAST(sum(weight_lbs * 100) AS HUGEINT) + count(weight_lbs)) // (2 * count(weight_lbs))) / 100.0
                ELSE -((2 * CAST(-sum(weight_lbs * 100) AS HUGEINT) + count(weight_lbs)) // (2 * count(weight_lbs))) / 100.0
           END AS avg_weight_lbs,
           sum(set_volume_lbs) AS total_volume_lbs,
           bool_and(reps BETWEEN 5 AND 8) AS all_sets_in_rep_range,
           count(*) = expected_sets AS completed_all_sets
    FROM stg
    GROUP BY athlete_id, logged_date, day_type, exercise, side, is_unilateral, expected_sets
)
SELECT athlete_id, exercise, side, count(*) AS sessions,
       count(*) FILTER (WHERE all_sets_in_rep_range) AS in_range_sessions,
       count(*) FILTER (WHERE NOT all_sets_in_rep_range) AS out_of_range_sessions,
       count(*) FILTER (WHERE all_sets_in_rep_range IS NULL) AS unknown_range_sessions,
       count(*) FILTER (WHERE completed_all_sets) AS completed_sessions
FROM sess GROUP BY athlete_id, exercise, side
