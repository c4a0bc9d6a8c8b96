"""End-to-end jobs over a store location: each reads the tables it needs and returns a DataFrame."""
