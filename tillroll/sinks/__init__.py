"""Sinks: warehouse tables replaced atomically, and CSV report files."""
