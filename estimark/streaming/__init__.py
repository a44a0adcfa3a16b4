"""Structured Streaming versions of ingest, request estimation and run
evaluation. Each reads its source table as a file stream, keeps the state it
needs to count every record once, and writes through an idempotent sink so a
restart from the checkpoint neither loses nor repeats output."""
