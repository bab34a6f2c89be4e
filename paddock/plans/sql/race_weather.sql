WITH s AS (SELECT DISTINCT * FROM weather WHERE session = 'R')
SELECT series_id, year, round, CAST(max(CASE WHEN rainfall THEN 1 ELSE 0 END) AS INTEGER) AS is_wet_race,
       avg(air_temp) AS avg_air_temp, avg(humidity) AS avg_humidity, count(*) AS samples
FROM s GROUP BY ALL
