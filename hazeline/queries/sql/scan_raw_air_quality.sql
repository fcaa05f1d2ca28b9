SELECT * FROM raw_air_quality
