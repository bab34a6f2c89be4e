WITH best AS (
    SELECT series_id, year, round, driver_number, min(lap_time_ms) / 1000.0 AS quali_best_lap_s
    FROM laps WHERE session = 'Q' GROUP BY ALL
)
SELECT *, round_even((quali_best_lap_s - min(quali_best_lap_s) OVER (PARTITION BY series_id, year, round)) * 10000, 0) / 10000
       AS gap_to_pole_s
FROM best
