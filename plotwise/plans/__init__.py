"""End-to-end jobs composed from the operators; each takes (spark, folder)."""
