"""Readers and writers for station files, roster sheets, maps and job-managed tables."""
