"""Column expressions. None of them triggers a Spark job or runs outside the JVM."""
