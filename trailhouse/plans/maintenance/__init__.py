"""Maintenance jobs for the warehouse tables and their derived summary tables."""
