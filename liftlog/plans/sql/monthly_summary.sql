-- Reference result of the monthly_summary job, for DuckDB over the raw tables as views.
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
),
pr AS (
    SELECT *,
           CASE WHEN prev_best_weight_lbs IS NULL THEN TRUE
                WHEN max_weight_lbs > prev_best_weight_lbs THEN TRUE
                ELSE FALSE END AS is_weight_pr,
           max_weight_lbs - coalesce(prev_best_weight_lbs, max_weight_lbs) AS weight_pr_increase_lbs
    FROM (
        SELECT *,
               max(max_weight_lbs) OVER (PARTITION BY athlete_id, exercise, side ORDER BY logged_date, day_type NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best_weight_lbs,
               max(total_volume_lbs) OVER (PARTITION BY athlete_id, exercise, side ORDER BY logged_date, day_type NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best_volume_lbs,
               rank() OVER (PARTITION BY athlete_id, exercise, side
                            ORDER BY max_weight_lbs DESC NULLS FIRST, logged_date) AS weight_rank,
               row_number() OVER (PARTITION BY athlete_id, exercise, side ORDER BY logged_date, day_type NULLS LAST) AS series_position
        FROM sess
    ) t
)
SELECT athlete_id, date_trunc('month', logged_date)::DATE AS month_start,
       count(DISTINCT logged_date) AS training_days, count(*) AS sessions,
       sum(total_volume_lbs) AS volume_lbs,
       count(*) FILTER (WHERE is_weight_pr AND prev_best_weight_lbs IS NOT NULL) AS weight_prs
FROM pr GROUP BY ALL
