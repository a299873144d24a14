"""Row-level expressions, written as Spark SQL strings so they are composable and run in the JVM."""
