"""Readers for the log tables, the rule tables and the streams."""
