"""Reusable column expressions and small DataFrame building blocks.

Everything here compiles to built-in Spark expressions, so it stays inside whole-stage
code generation and never leaves the JVM.
"""
