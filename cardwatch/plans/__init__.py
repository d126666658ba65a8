"""Jobs over the landed tables: each takes (spark, root) and returns a
DataFrame; jobs whose result SQL can state carry it as a ``*_SQL`` constant."""
