"""Readers and writers: fixed-schema inputs, ingest jobs and result exports."""
