"""Readers and writers: input tables, text and CSV formats, versioned outputs and scratch space."""
