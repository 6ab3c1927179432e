"""Column expressions that use only Spark built-ins, so no rows are sent to Python workers."""
