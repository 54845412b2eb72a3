"""Readers and writers: reading files, the station catalogue, gridded fields, CSV export."""
