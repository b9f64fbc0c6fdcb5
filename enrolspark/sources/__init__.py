"""Typed scans of the snapshot tables and raw logs, body parsers and sinks."""
