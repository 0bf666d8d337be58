-- Reference result of the fct_daily_weight job, for DuckDB over the raw tables as views.
WITH stgw AS (
    SELECT athlete_id, date AS logged_date, weight_lbs
    FROM weigh_ins
    WHERE date IS NOT NULL AND weight_lbs IS NOT NULL
),
daily AS (
    SELECT athlete_id, logged_date, weight_lbs,
           ((2 * s + n) // (2 * n)) / 100.0 AS weight_7day_avg_lbs,
           weight_lbs - lag(weight_lbs) OVER (PARTITION BY athlete_id ORDER BY logged_date, weight_lbs) AS weight_change_lbs,
           row_number() OVER (PARTITION BY athlete_id ORDER BY logged_date, weight_lbs) AS position
    FROM (
        SELECT *,
               sum(CAST(weight_lbs * 100 AS BIGINT)) OVER f AS s,
               count(*) OVER f AS n
        FROM stgw
        WINDOW f AS (PARTITION BY athlete_id ORDER BY logged_date, weight_lbs
                     ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
    ) t
)
SELECT athlete_id, logged_date, weight_lbs, weight_7day_avg_lbs, weight_change_lbs FROM daily
