"""Wide-to-long and long-to-wide reshaping.

Melting is a narrow ``Generate`` over an array of structs, so it keeps the
child's partitioning and adds no shuffle. Spreading uses conditional
aggregates over a value list the caller names, so Spark never has to discover
pivot values with an extra job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    cells: Sequence[tuple[Mapping[str, object], str]],
    value_name: str = "value",
    drop_nulls: bool = True,
) -> DataFrame:
    """Turn named cells of each row into rows.

    ``cells`` lists, per output row, the literal labels to attach (for example
    ``{"measure": "population", "year": 2015}``) and the source column name.
    Null cells give no row unless ``drop_nulls`` is false.
    """
    structs = [
        F.struct(*[F.lit(v).alias(k) for k, v in labels.items()], F.col(src).alias(value_name))
        for labels, src in cells
    ]
    out = df.select(*id_cols, F.inline(F.array(*structs)))
    return out.where(F.col(value_name).isNotNull()) if drop_nulls else out


def spread(
    df: DataFrame,
    key_cols: Sequence[str],
    pivot_col: str,
    values: Sequence,
    value_col: str,
    names: Sequence[str] | None = None,
    agg=F.max,
) -> DataFrame:
    """One column per listed pivot value holding ``agg(value_col)`` for that value, null when absent."""
    names = list(names) if names is not None else [str(v) for v in values]
    return df.groupBy(*key_cols).agg(
        *[agg(F.when(F.col(pivot_col) == F.lit(v), F.col(value_col))).alias(n) for v, n in zip(values, names)]
    )


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Append batches by column name, keeping duplicates; a column missing from a batch is null there."""
    if not frames:
        raise ValueError("union_batches needs at least one DataFrame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def normalize_names(df: DataFrame, separator: str = "_") -> DataFrame:
    """Lower snake case column names (blanks, dashes and dots become ``separator``).

    Two columns that would get the same name (ignoring case) are an error,
    since Spark resolves names case-insensitively and would make them
    ambiguous.
    """
    import re

    renames = {c: re.sub(r"[\s\-.]+", separator, c.strip()).lower() for c in df.columns}
    seen: dict[str, str] = {}
    for old, new in renames.items():
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.withColumnsRenamed({o: n for o, n in renames.items() if o != n})


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    first: Sequence[str] = (),
) -> DataFrame:
    """Keep the listed columns (all if none), drop others, and move ``first`` to the front in that order."""
    cols = [c for c in (keep if keep is not None else df.columns) if c not in set(drop)]
    front = [c for c in first if c in cols]
    return df.select(*front, *[c for c in cols if c not in set(front)])


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a value in every listed column (a key, a metro, an income, ...)."""
    return df.dropna(how="any", subset=list(columns))
