"""Readers of landed data and the warehouse tables the jobs store."""
