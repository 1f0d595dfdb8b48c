"""Readers and writers: message topics, the fixed-width station file, order files, tables."""
