-- Reference result of the null_profile job, for DuckDB over the raw tables as views.
SELECT 'workout_sets' AS table_name, column_name, rows, nulls FROM (
    UNPIVOT (SELECT count(*) AS rows,
                    count(*) FILTER (WHERE athlete_id IS NULL) AS athlete_id,
                    count(*) FILTER (WHERE date IS NULL) AS date,
                    count(*) FILTER (WHERE day_type IS NULL) AS day_type,
                    count(*) FILTER (WHERE exercise IS NULL) AS exercise,
                    count(*) FILTER (WHERE side IS NULL) AS side,
                    count(*) FILTER (WHERE set_number IS NULL) AS set_number,
                    count(*) FILTER (WHERE weight_lbs IS NULL) AS weight_lbs,
                    count(*) FILTER (WHERE reps IS NULL) AS reps,
                    count(*) FILTER (WHERE entered_at IS NULL) AS entered_at
             FROM workout_sets)
    ON athlete_id, date, day_type, exercise, side, set_number, weight_lbs, reps, entered_at
    INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'weigh_ins', column_name, rows, nulls FROM (
    UNPIVOT (SELECT count(*) AS rows,
                    count(*) FILTER (WHERE athlete_id IS NULL) AS athlete_id,
                    count(*) FILTER (WHERE date IS NULL) AS date,
                    count(*) FILTER (WHERE weight_lbs IS NULL) AS weight_lbs,
                    count(*) FILTER (WHERE entered_at IS NULL) AS entered_at
             FROM weigh_ins)
    ON athlete_id, date, weight_lbs, entered_at
    INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'uploads', column_name, rows, nulls FROM (
    UNPIVOT (SELECT count(*) AS rows,
                    count(*) FILTER (WHERE upload_id IS NULL) AS upload_id,
                    count(*) FILTER (WHERE athlete_id IS NULL) AS athlete_id,
                    count(*) FILTER (WHERE kind IS NULL) AS kind,
                    count(*) FILTER (WHERE file_name IS NULL) AS file_name,
                    count(*) FILTER (WHERE uploaded_at IS NULL) AS uploaded_at,
                    count(*) FILTER (WHERE content IS NULL) AS content
             FROM uploads)
    ON upload_id, athlete_id, kind, file_name, uploaded_at, content
    INTO NAME column_name VALUE nulls)
