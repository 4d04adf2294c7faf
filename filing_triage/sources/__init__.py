"""Readers with declared schemas, and the sinks the reports are written to."""
