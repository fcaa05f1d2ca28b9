-- A level belongs to the band with low < level <= high; an unknown level is looked up as infinity.
SELECT *
FROM (VALUES
    ('-inf'::DOUBLE, 30, 'Good', '#16a34a', 'Safe for all outdoor activities.', 'Yes'),
    (30, 60, 'Satisfactory', '#65a30d', 'Sensitive groups should limit exertion.', 'Yes'),
    (60, 90, 'Moderate', '#d97706', 'Children and elderly avoid outdoor exertion.', 'With caution'),
    (90, 120, 'Poor', '#ea580c', 'Wear a mask if going outside.', 'No'),
    (120, 250, 'Very Poor', '#dc2626', 'Avoid going outside.', 'No'),
    (250, 'inf'::DOUBLE, 'Severe', '#7c3aed', 'Health emergency. Stay indoors.', 'No')
) AS band(low, high, aqi_category, aqi_color, advice, safe_to_exercise)
