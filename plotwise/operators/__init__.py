"""DataFrame operators: home records, layers, overlays, proximity, ranking,
profiling, regression and spatial statistics."""
