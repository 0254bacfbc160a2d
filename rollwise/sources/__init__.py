"""Reading and writing tables: landed samples, the keyed store, the hourly
rollup, staged table folders, catalog tables, JDBC and the sample generator."""
