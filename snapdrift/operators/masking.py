"""Column masking and exclusion, applied before rows are exported from their database."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField

from snapdrift.functions.columns import column_named
from snapdrift.functions.literals import is_text

MASK = "***"
KEEP, MASKED, DROP = "keep", "mask", "drop"


def mask_value(field: StructField) -> Column:
    """Return a masked column's replacement: `MASK` for text (even if null), otherwise null."""
    return lit(MASK if is_text(field) else None).cast(field.dataType)


def resolve_column_actions(
    columns: Collection[str], mask: Collection[str] = (), exclude: Collection[str] = ()
) -> dict[str, str]:
    """Map each column to keep, mask or drop. Matching ignores case; `exclude` overrides `mask`.

    Unknown names raise `ValueError`, as a typo would otherwise export the column unmasked.
    """
    masked, excluded = ({name.lower() for name in names} for names in (mask, exclude))
    unknown = (masked | excluded) - {column.lower() for column in columns}
    if unknown:
        raise ValueError(
            f"The policy names unknown columns: {', '.join(sorted(unknown))}"
        )
    return {
        column: (
            DROP
            if column.lower() in excluded
            else MASKED if column.lower() in masked else KEEP
        )
        for column in columns
    }


def masked_columns(
    df: DataFrame, mask: Collection[str] = (), exclude: Collection[str] = ()
) -> list[Column]:
    """Build the select list that applies a masking policy."""
    actions = resolve_column_actions(df.columns, mask, exclude)
    return [
        (
            mask_value(field).alias(field.name, metadata=field.metadata)
            if actions[field.name] == MASKED
            else column_named(field.name)
        )
        for field in df.schema
        if actions[field.name] != DROP
    ]


def mask_columns(
    df: DataFrame, mask: Collection[str] = (), exclude: Collection[str] = ()
) -> DataFrame:
    """Mask the `mask` columns and drop the `exclude` columns. Neither is read from the source."""
    return df.select(*masked_columns(df, mask, exclude))
