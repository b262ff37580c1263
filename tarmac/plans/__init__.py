"""End-to-end jobs over the flight tables."""
