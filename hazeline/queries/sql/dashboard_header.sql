-- uses: last_updated, city_list, series_peak
SELECT * FROM last_updated, (SELECT count(*) AS cities FROM city_list), series_peak
