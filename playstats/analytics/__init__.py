"""Analyses of the stored listens beyond the standard reports: audience, habits, charts and affinities."""
