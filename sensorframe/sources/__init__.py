"""Readers and writers for raw tables, CSV shards, stage tables and stores."""
