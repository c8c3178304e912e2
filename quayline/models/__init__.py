"""Model fitting functions. Unlike the operators, these are eager and trigger Spark jobs when called."""
