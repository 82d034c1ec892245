"""Readers and writers for archives, landing files, input tables and the warehouse."""
