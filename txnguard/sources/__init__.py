"""Readers and writers: tables, files, the transaction topic and model bundles."""
