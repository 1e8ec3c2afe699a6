"""Reading landed raw tables and saved API responses; writing entity tables."""
