"""Row-level column expressions. Like Spark's built-ins, they accept a Column or a column name."""
