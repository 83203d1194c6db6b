"""Sales by product, location and time."""
