"""Readers: lake tables, raw file folders, JSON documents and entity collections."""
