"""Readers and writers: landing files, uploads, recorded tables and the warehouse."""
