"""The football jobs, ready to run.

Most take a session and a ``Source`` of tables, and return a DataFrame. Those that store something also
take the workspace to put it ``into``; ``hashmark.workspace.destination`` says what happens without one.
Each ``*_sql`` module restates its neighbour's exact results in DuckDB SQL, as a cross-check for the tests.
"""
