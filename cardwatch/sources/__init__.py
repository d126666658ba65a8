"""Declared table schemas and readers, CSV landing, and streaming sources and
exactly-once sinks."""
