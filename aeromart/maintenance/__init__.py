"""Maintenance jobs for a loaded star schema: corrections, airport changes, recovered rows and historical facts."""
