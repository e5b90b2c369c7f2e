"""Numerical kernels that cannot be expressed in SQL, run on executors per series or shard."""
