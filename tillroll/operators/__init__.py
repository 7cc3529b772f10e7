"""Table-level operators: DataFrame -> DataFrame steps and the six source cleaners."""
