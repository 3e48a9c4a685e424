"""Row-level expressions that use only Spark built-in functions.

``ids``, ``names`` and ``points`` return columns. ``sql``, ``json_text`` and ``csv_text`` return SQL
strings, because the parsers nest them deeply inside higher-order functions.
"""
