WITH c AS (SELECT DISTINCT series_id, year, round, event_name, event_date, event_format FROM calendar
           WHERE event_format <> 'testing'),
d AS (SELECT *, count(event_date) OVER (PARTITION BY series_id, year) AS dated FROM c)
SELECT series_id, year, round, event_name, event_date, event_format FROM d
WHERE CAST(event_date AT TIME ZONE 'UTC' AS DATE) >= DATE '2026-07-01' OR dated = 0
