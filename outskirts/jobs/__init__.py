"""Idempotent jobs that read files, write tables and print reports."""
