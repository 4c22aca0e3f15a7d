"""Streaming ingestion of the three order topics and live views over them."""
