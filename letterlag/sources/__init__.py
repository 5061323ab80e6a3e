"""Readers for source tables and uploaded files, and writers for exports."""
