"""Column expressions. Except for the UDFs in `wire` and `forms`, all use Spark built-ins and run in the JVM."""
