WITH cal AS (
    SELECT series_id, year, round, any_value(event_name) AS event_name,
           any_value(event_date) AS event_date, any_value(event_format) AS event_format
    FROM calendar GROUP BY series_id, year, round
), events AS (
    SELECT series_id, year, round, event_name FROM cal
    WHERE event_format <> 'testing' AND event_date <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
), res AS (
    SELECT DISTINCT * FROM session_results
), lap_rows AS (
    SELECT DISTINCT series_id, year, round, session, driver_number, lap_number, lap_time_ms, pit_out_ms FROM laps
), race_laps AS (
    SELECT series_id, year, round, driver_number, min(lap_time_ms) / 1000.0 AS fastest_lap_s,
           count(pit_out_ms) AS pits
    FROM lap_rows WHERE session = 'R' GROUP BY ALL
), quali AS (
    SELECT series_id, year, round, driver_number, min(lap_time_ms) / 1000.0 AS best
    FROM lap_rows WHERE session = 'Q' GROUP BY ALL
), quali_gap AS (
    SELECT *, round_even((best - min(best) OVER (PARTITION BY series_id, year, round)) * 10000, 0) / 10000 AS gap
    FROM quali
), typed AS (
    SELECT r.*,
           CASE WHEN isnan(TRY_CAST(trim(grid_position) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(grid_position) AS DOUBLE) END AS grid_num,
           CASE WHEN isnan(TRY_CAST(trim(final_position) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(final_position) AS DOUBLE) END AS final_num
    FROM res r WHERE session = 'R'
), entries AS (
    SELECT t.series_id, t.year, t.round, t.driver_abbr, t.driver_number, t.team, e.event_name,
           CASE WHEN t.grid_num = 0 THEN NULL ELSE t.grid_num END AS grid_position,
           t.final_num AS final_position, t.points,
           CASE WHEN regexp_matches(upper(t.status),
                'ACCIDENT|BRAKES|COLLISION|ELECTRICAL|ENGINE|GEARBOX|HYDRAULICS|MECHANICAL|OVERHEATING|POWER UNIT|RETIRED|SUSPENSION')
                THEN 1 ELSE 0 END AS is_dnf,
           rl.fastest_lap_s, CAST(coalesce(rl.pits, 0) AS INTEGER) AS pit_stop_count,
           q.best AS quali_best_lap_s, q.gap AS gap_to_pole_s,
           CASE WHEN t.final_num <= 3 THEN 1 ELSE 0 END AS top3,
           CASE WHEN t.year = 2026 THEN 1.0 ELSE 0.4 END AS sample_weight
    FROM typed t
    JOIN events e USING (series_id, year, round)
    LEFT JOIN race_laps rl USING (series_id, year, round, driver_number)
    LEFT JOIN quali_gap q USING (series_id, year, round, driver_number)
)
SELECT * FROM entries
