"""Readers: tables, raw export files, written prediction and metrics files."""
