"""Column expressions shared by every job. All of them stay inside Spark's JVM expressions
(and so inside whole-stage code generation) except the HTML decoder in ``text``."""
