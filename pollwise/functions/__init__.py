"""Column expressions: log-odds, points, normal and Student t laws."""
