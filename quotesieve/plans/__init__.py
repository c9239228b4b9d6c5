"""Batch jobs that chain sources and operators. Each is safe to rerun after an interruption."""
