"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and work unchanged on batch and streaming frames.
"""
