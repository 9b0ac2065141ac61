"""Jobs and reports composed from the building blocks."""
