"""Column expressions shared by batch and streaming operators.

Everything here builds on built-in Spark SQL functions so that plans stay
inside whole-stage code generation; no Python runs per row.
"""


def fence(df, columns: list[str]):
    """Keep the optimizer from copying the definitions of ``columns`` into
    later filters.

    A filter on a derived column is normally pushed below the projection
    that defines it, with the definition substituted in place of the column.
    For costly definitions (a regex pass, a JSON parse) that evaluates them
    twice per row, and nested definitions multiply. Passing ``columns``
    through a one-element ``inline`` makes them generator outputs, which
    such filters are not pushed through; the other columns pass beside the
    generator, so filters on them still reach the scan and unused ones are
    still pruned. The generator is a trivial per-row step in the same
    code-generated stage.
    """
    from pyspark.sql import functions as F

    others = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    fenced = F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in columns])))
    return df.select(*others, fenced)
