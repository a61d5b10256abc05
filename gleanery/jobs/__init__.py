"""Batch jobs that write to a store. Keyed jobs are idempotent and can be interrupted and rerun at any point."""
