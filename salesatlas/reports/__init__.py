"""Sales reports. Each is a lazy DataFrame over the source tables or the star schema."""
