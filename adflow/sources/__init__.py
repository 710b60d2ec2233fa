"""Readers and writers: tables, request logs, inventory feeds and databases, events, state dumps."""
