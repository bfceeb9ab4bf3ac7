"""Spatial jobs on polygons and geolocated sales. Coordinates are in degrees and treated as planar."""
