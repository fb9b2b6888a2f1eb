"""Readers and writers: corpus JSON, pair CSV, inference results, tables."""
