"""Dashboard panels and analyses of cleaned trips.

Trips are always aggregated first. Windows and sorts run only on the aggregates, whose size is bounded by
the number of zones or calendar hours, regardless of trip volume.
"""
