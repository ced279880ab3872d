"""Maintenance jobs that merge, compact, version, replay and publish the append-only tables."""
