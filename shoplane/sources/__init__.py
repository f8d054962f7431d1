"""Readers and writers: tables, topics, the catalog file and the deny-list store."""
