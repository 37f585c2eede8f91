"""Column expressions that implement the shop's business rules using only Spark built-ins, with no Python UDFs."""
