"""Time-based analyses of flight movements: aircraft rotations, airport congestion and connections."""
