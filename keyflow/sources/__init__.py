"""Readers for log dumps, text lines, REST payloads and database extracts."""
