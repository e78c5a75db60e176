"""NumPy kernels for computations with no Spark operator, run inside tasks on bounded inputs."""
