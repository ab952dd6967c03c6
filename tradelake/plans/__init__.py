"""Batch jobs that modify the stored tables. Each can be interrupted at any point and safely rerun."""
