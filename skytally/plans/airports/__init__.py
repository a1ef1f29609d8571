"""Airport metrics: daily traffic, hourly profiles and disruptions."""
