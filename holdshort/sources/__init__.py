"""Readers and writers for input tables, incoming files, stored outputs, logs and databases."""
