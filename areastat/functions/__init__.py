"""Column expression helpers. All expressions are evaluated in the JVM."""
