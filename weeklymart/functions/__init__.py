"""Column expressions for text, dates and prices. All use Spark built-in functions and run in the JVM."""
