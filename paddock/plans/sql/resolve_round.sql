WITH subs AS (
    SELECT grid_id, any_value(series_id) AS series_id, any_value(year) AS year, any_value(race_name) AS race_name,
           max(round) AS round
    FROM grids GROUP BY grid_id
), ev AS (
    SELECT series_id, year, round AS ev_round, any_value(event_name) AS event_name FROM calendar
    WHERE round >= 1 GROUP BY ALL
), found AS (
    SELECT s.grid_id, arg_min(e.ev_round, (lower(e.event_name) <> lower(s.race_name), e.ev_round)) AS found_round
    FROM subs s JOIN ev e ON s.series_id = e.series_id AND s.year = e.year
    WHERE s.round IS NULL AND contains(lower(e.event_name), lower(s.race_name))
    GROUP BY s.grid_id
), chosen AS (
    SELECT s.grid_id, s.series_id, s.year, s.race_name, coalesce(s.round, f.found_round) AS round
    FROM subs s LEFT JOIN found f USING (grid_id)
)
SELECT c.grid_id, c.series_id, c.year, c.race_name, CAST(c.round AS INTEGER) AS round, e.event_name,
       c.round IS NOT NULL AS resolved
FROM chosen c LEFT JOIN ev e ON c.series_id = e.series_id AND c.year = e.year AND c.round = e.ev_round
