"""Column expressions used by the jobs; all run inside the JVM, none is a Python UDF
except the title folding helper, which needs Unicode decomposition."""
