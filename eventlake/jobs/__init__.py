"""Batch jobs that load and maintain the lake. ``eventlake.cli`` runs them from the command line."""
