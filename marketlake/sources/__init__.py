"""Readers and writers: tables, JSON files, topics, search indexes, the HTTP feed and tables upserted by partition."""
