"""Readers and writers for every file format the jobs use, all with explicit schemas."""
