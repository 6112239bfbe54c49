"""Ingestion of newly published ride, weather, college and station status data into tables."""
