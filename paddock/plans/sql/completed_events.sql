SELECT DISTINCT series_id, year, round, event_name, event_date, event_format FROM calendar
WHERE event_format <> 'testing' AND event_date <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
