"""A validated star schema of airline on-time data, with jobs to maintain and query it."""
