-- uses: pollution_trends
SELECT * FROM pollution_trends
