"""Readers: topic dumps and broker streams, text, tables and date-range scans."""
