SELECT run_id, server_id, duration_s,
    if(count(*) OVER recent >= 5, median(duration_s) OVER recent, NULL) AS usual_s,
    coalesce(duration_s > 3 * usual_s, false) AS is_outlier
FROM (
    SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_s
    FROM export_runs WHERE export_mode <> 'Off' AND finished_at >= started_at
)
WINDOW recent AS (PARTITION BY server_id ORDER BY run_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
