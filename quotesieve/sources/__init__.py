"""Readers and writers: input tables, the price store, the alert history, the directory and reports."""
