"""Surrogate keys and row hashes.

64-bit hashes collide at the scale of billions of rows, so loads never match on a hash alone: they
compare the business key, or a business ID together with the row hash.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, as_column


def row_hash(*column_names: str) -> Column:
    """Compute a deterministic, non-null 64-bit hash of the named columns or struct fields.

    ``xxhash64`` skips nulls, which would make (null, 'a') collide with ('a', null), so each value is
    hashed together with a null indicator.
    """
    paths = (".".join(f"`{part}`" for part in name.split(".")) for name in column_names)
    return F.expr(
        "xxhash64({})".format(", ".join(f"{path}, {path} IS NULL" for path in paths))
    )


def concat_key(*cols: ColumnOrName, separator: str = "") -> Column:
    """Concatenate columns into a string key, encoding nulls as ``NULL``.

    Without a separator, distinct keys such as ('ab', 'c') and ('a', 'bc') can collide.
    """
    string_cols = (
        F.coalesce(as_column(col).cast("string"), F.lit("NULL")) for col in cols
    )
    return F.concat_ws(separator, *string_cols)


def hash_concat_key(*cols: ColumnOrName, separator: str = "") -> Column:
    """Compute a 64-bit hash of the concatenated key."""
    return F.xxhash64(concat_key(*cols, separator=separator))
