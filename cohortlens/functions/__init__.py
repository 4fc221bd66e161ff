"""Column expressions: predicates, encodings and vector arithmetic.

All of them build JVM-side expressions (higher-order functions over arrays
included), so they stay inside whole-stage code generation.
"""
