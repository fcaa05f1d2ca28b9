"""Models trained on historical pollution and weather data."""
