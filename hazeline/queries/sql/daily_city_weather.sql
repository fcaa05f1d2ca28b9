-- DuckDB divides decimals as doubles, so the means are rounded in whole hundredths instead.
SELECT city, reading_date, means[1] AS avg_temp, means[2] AS avg_humidity, means[3] AS avg_wind_speed
FROM (
    SELECT *,
           [(sign(m.total) * (((abs(m.total) * 1000000)::HUGEINT + 5000 * m.n)
                              // nullif(10000 * m.n, 0)) * 0.01)::DECIMAL(18, 2)
            FOR m IN measures] AS means
    FROM (
        SELECT city,
               recorded_at::DATE AS reading_date,
               [{total: sum(temperature), n: count(temperature)},
                {total: sum(humidity::DECIMAL(18, 6)), n: count(humidity)},
                {total: sum(wind_speed), n: count(wind_speed)}] AS measures
        FROM raw_weather
        GROUP BY 1, 2
    )
)
