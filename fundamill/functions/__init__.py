"""Column expressions. All run in the JVM, except the HTML extraction UDFs in `pages`."""
