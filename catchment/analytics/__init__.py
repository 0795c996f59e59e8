"""Reports and models over collected data."""
