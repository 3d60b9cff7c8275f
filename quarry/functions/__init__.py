"""Column-level building blocks: decoders, encoders, tokenizers and aggregates.

Everything here is a Spark column expression (JVM side, inside whole-stage codegen)
except the SQL-callable mean in :mod:`quarry.functions.aggregates`.
"""
