"""Column -> Column functions: text parsers for listing fields and derived encodings.

Every function here builds a native Spark expression, so a whole parsing chain
stays inside whole-stage code generation with no Python worker in the plan.
"""
