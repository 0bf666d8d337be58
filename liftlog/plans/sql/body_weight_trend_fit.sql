-- Reference result of the body_weight_trend_fit job, for DuckDB over the raw tables as views.
WITH stgw AS (
    SELECT athlete_id, date AS logged_date, weight_lbs
    FROM weigh_ins
    WHERE date IS NOT NULL AND weight_lbs IS NOT NULL
)
SELECT athlete_id, count(*) AS points,
       7 * regr_slope(weight_lbs::DOUBLE, epoch(logged_date) / 86400.0) AS lbs_per_week,
       regr_intercept(weight_lbs::DOUBLE, epoch(logged_date) / 86400.0)
         + regr_slope(weight_lbs::DOUBLE, epoch(logged_date) / 86400.0) * (epoch(max(logged_date)) / 86400.0) AS fitted_last_lbs,
       CASE WHEN var_pop(weight_lbs::DOUBLE) = 0 THEN NULL
            ELSE regr_r2(weight_lbs::DOUBLE, epoch(logged_date) / 86400.0) END AS r2
FROM stgw GROUP BY athlete_id
HAVING min(logged_date) < max(logged_date)
