"""Ready-made queries over a folder of input tables.

Each is a function of a session and that folder, with its parameters as keyword arguments. Queries that write
take an `output` folder, by default a new one in scratch space. Beside each module, `<module>_sql` states the
same results in plain DuckDB SQL, for the default parameters; the tests compare the two.
"""
