"""Readers and writers: Parquet tables, GeoJSON, KML, census extracts, CSV."""
