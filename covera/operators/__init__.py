"""Reusable DataFrame operators and fitted stages."""
