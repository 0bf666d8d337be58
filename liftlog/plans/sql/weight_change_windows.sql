-- Reference result of the weight_change_windows job, for DuckDB over the raw tables as views.
WITH stgw AS (
    SELECT athlete_id, date AS logged_date, weight_lbs
    FROM weigh_ins
    WHERE date IS NOT NULL AND weight_lbs IS NOT NULL
)
SELECT athlete_id,
       max(logged_date) AS latest_date,
       arg_max(weight_lbs, (logged_date, weight_lbs)) AS latest_lbs,
       arg_max(weight_lbs, (logged_date, weight_lbs)) - arg_max(weight_lbs, (logged_date, weight_lbs)) FILTER (WHERE logged_date <= DATE '2026-07-01' - 7) AS change_7,
       arg_max(weight_lbs, (logged_date, weight_lbs)) - arg_max(weight_lbs, (logged_date, weight_lbs)) FILTER (WHERE logged_date <= DATE '2026-07-01' - 30) AS change_30,
       arg_max(weight_lbs, (logged_date, weight_lbs)) - arg_max(weight_lbs, (logged_date, weight_lbs)) FILTER (WHERE logged_date <= DATE '2026-07-01' - 90) AS change_90
FROM stgw WHERE logged_date <= DATE '2026-07-01'
GROUP BY athlete_id
