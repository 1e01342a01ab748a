"""General helpers for building column expressions."""

from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache, wraps
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.utils import get_active_spark_context

ColumnOrName = Column | str


def reused(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder per SparkContext, for calls with only str or int arguments.

    Expressions are immutable, so they are safe to cache. Building each node takes several JVM
    calls, which would add up to seconds for the larger plans.
    """

    @lru_cache(maxsize=1024, typed=True)
    def build_cached(spark_context: object, *args, **kwargs) -> Column:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        if all(isinstance(value, str | int) for value in (*args, *kwargs.values())):
            return build_cached(get_active_spark_context(), *args, **kwargs)
        return build(*args, **kwargs)

    return wrapper


@reused
def constant(value: str | int) -> Column:
    """Return a cached literal column."""
    return lit(value)


@reused
def as_column(value: ColumnOrName) -> Column:
    """Return a Column, treating a string as a column name like the built-in functions do."""
    return col(value) if isinstance(value, str) else value


@reused
def column_named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


@reused
def _constant_map(*items: str | int) -> Column:
    return create_map(*map(constant, items))


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up the key in a constant mapping, returning null if it is not found."""
    return try_element_at(
        _constant_map(*chain.from_iterable(mapping.items())), as_column(key)
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into every use."""
    return explode(array(value))


def collect_ordered_list(
    value: ColumnOrName, order_by: Sequence[ColumnOrName]
) -> Column:
    """Collect a group's values into an array sorted by `order_by`, breaking ties by value.

    The whole group is collected into a single row, so use this only on groups of bounded size.
    """
    keys = [as_column(key).alias(f"key_{index}") for index, key in enumerate(order_by)]
    return sort_array(collect_list(struct(*keys, as_column(value).alias("value"))))[
        "value"
    ]


@reused
def entries(items: ColumnOrName) -> Column:
    """Return the array, or an empty array if it is null."""
    return coalesce(as_column(items), array())


def null_if_empty_array(items: ColumnOrName) -> Column:
    """Return the array, or null if it is empty."""
    return when(size(items) > 0, as_column(items))


@reused
def or_zero(count: ColumnOrName) -> Column:
    """Replace null with zero, e.g. in a count after an outer join."""
    return coalesce(as_column(count), lit(0))


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def count_matching(column: ColumnOrName, *values: str) -> Column:
    """Count the rows in which the column equals one of the values."""
    return count_if(as_column(column).isin(*values))


@reused
def sole_value(column: ColumnOrName) -> Column:
    """Aggregate to the group's only distinct non-null value, or null if the values differ."""
    return when(F.min(column) == F.max(column), F.min(column))
