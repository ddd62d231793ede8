"""Row-level expressions. Most are SQL strings, so they can nest inside SQL lambdas and are parsed in one JVM call."""
