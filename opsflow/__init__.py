"""Spark jobs for teaching site data: logs, timetables, rooms and video comments."""

__version__ = "0.1.0"
