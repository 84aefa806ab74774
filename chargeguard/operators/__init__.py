"""DataFrame -> DataFrame operators: history windows, splits, encoding,
decision tables, metrics, profiling, training and explanation."""
