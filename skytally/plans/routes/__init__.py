"""Route analytics: market share, schedules and passenger impact. Routes are directional."""
