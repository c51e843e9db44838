"""Column expressions: date parsing, codes, business rules and rates.

Everything here builds Spark ``Column`` objects from built-in functions, so the
work stays inside whole-stage code generation and needs no Python UDF.
"""
