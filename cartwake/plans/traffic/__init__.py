"""Aggregate traffic metrics and change analysis."""
