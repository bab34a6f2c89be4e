WITH lap_rows AS (
    SELECT DISTINCT series_id, year, round, driver_number, lap_number, lap_time_ms, pit_out_ms
    FROM laps WHERE session = 'R'
)
SELECT series_id, year, round, driver_number, min(lap_time_ms) / 1000.0 AS fastest_lap_s,
       CAST(count(pit_out_ms) AS INTEGER) AS pit_stops, CAST(count(*) AS INTEGER) AS laps
FROM lap_rows GROUP BY ALL
