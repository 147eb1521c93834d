"""Low-level helpers used by the operators.

Scalar helpers take and return Spark SQL expression strings. A snapshot has over a hundred formulas, and a string
passes each one to Spark in a single call, whereas ``Column`` operators would need one call per term.
"""
