"""Readers and writers. Each takes its path as an argument and uses an explicit schema."""
