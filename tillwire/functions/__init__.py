"""Column expressions. All of them run in the JVM and none triggers a Spark job."""
