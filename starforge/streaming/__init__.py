"""Restartable streams over landed company files."""
