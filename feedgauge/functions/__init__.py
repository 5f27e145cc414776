"""Row-level rules as Spark SQL expression strings, for ``selectExpr``, ``where`` and ``expr``.

Arguments are column names or SQL expressions. Strings are easy to compose and reach the JVM in one
call, whereas a tree of ``Column`` objects takes several calls per node.
"""
