WITH counted AS (
    SELECT *, count(driver_abbr) OVER w AS na, count(team) OVER w AS nt, count(grid_position) OVER w AS ng
    FROM grids WINDOW w AS (PARTITION BY grid_id)
), typed AS (
    SELECT *, CASE WHEN isnan(TRY_CAST(trim(grid_position) AS DOUBLE)) THEN NULL
                   ELSE TRY_CAST(trim(grid_position) AS DOUBLE) END AS g
    FROM counted WHERE na > 0 AND nt > 0 AND ng > 0
)
SELECT grid_id, line_no, series_id, year, race_name, round, driver_abbr, team,
       CASE WHEN g = 0 THEN NULL ELSE g END AS grid_position, gap_to_pole_s, line_no AS entry_order
FROM typed
