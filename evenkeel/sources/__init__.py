"""Readers and writers for study tables, CSV manifests, JSON Lines logs, image folders and job outputs."""
