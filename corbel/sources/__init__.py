"""Readers and writers: tables, delimited text, JSON, text folders, topics, wide-column cells."""
