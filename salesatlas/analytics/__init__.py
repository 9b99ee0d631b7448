"""Market basket analysis, geospatial analysis, entity resolution and approximate aggregations."""
