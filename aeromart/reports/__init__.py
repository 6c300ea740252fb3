"""Delay reports. Each pre-aggregates flights to counts and sums before ranking or comparing."""
