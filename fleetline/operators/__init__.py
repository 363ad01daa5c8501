"""Reusable table operations the jobs are composed from."""
