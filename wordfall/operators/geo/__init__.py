"""Geospatial distances, neighbour search and point clustering."""
