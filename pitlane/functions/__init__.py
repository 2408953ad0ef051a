"""Column-level functions: text parsing, display names and report formatting.

Every function here returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; none of them is a Python UDF.
"""
