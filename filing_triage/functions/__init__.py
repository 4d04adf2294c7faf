"""Column expressions: classification rules, date rules and text helpers.

All of them are built-in Spark expressions and stay inside whole-stage
code generation, except the Unicode name normaliser in ``text``, which is
an Arrow-batched pandas UDF because Spark has no NFKC function.
"""
