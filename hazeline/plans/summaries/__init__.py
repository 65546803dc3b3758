"""Summary statistics and AQI per reading, block, hour, day and station."""
