"""Batch jobs that write to a warehouse or lake. Each can run standalone and is safe to rerun after an interruption."""
