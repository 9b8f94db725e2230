"""Readers and writers for stored tables, files, captures and topics."""
