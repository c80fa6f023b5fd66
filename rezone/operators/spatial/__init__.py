"""Spatial joins and measurements of points and polygons, partitioned by square tiles."""
