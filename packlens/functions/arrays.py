"""Array expressions that process each document within a single row to avoid a shuffle."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark re-evaluates an expression referenced inside a lambda for every array element, which makes a
    linear pass over a document quadratic.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def string_map(entries: Mapping[str, str]) -> Column:
    """Build a map literal. Passing it as JSON takes one JVM call instead of two per entry."""
    return F.from_json(F.lit(json.dumps(dict(entries))), "map<string,string>")


def string_array(items: Sequence[str]) -> Column:
    """Build an array literal, which may be empty, in the same way as ``string_map``."""
    return F.from_json(F.lit(json.dumps(list(items))), "array<string>")


def null_if_empty(items: Column) -> Column:
    """Return the array, or null if it is empty."""
    return bind_once(items, lambda arr: F.when(F.size(arr) > 0, arr))


def last_items(items: Column, count: int) -> Column:
    """Return the last ``count`` elements, or all of them if there are fewer."""
    return F.reverse(F.slice(F.reverse(items), 1, count))


def transform_with_previous(
    items: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(previous, item)`` to every element. ``previous`` is null for the first element."""
    return bind_once(
        items,
        lambda arr: F.transform(
            arr, lambda item, index: func(F.get(arr, index - 1), item)
        ),
    )


def split_runs(
    items: Column, is_same_run: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into maximal runs of consecutive elements for which ``is_same_run(previous, item)`` is true."""

    def split_array(arr: Column) -> Column:
        def mark_run_start(item: Column, index: Column) -> Column:
            return F.when(
                (index > 0) & is_same_run(F.get(arr, index - 1), item), None
            ).otherwise(index)

        def build_runs(starts: Column) -> Column:
            def slice_run(start: Column, run_index: Column) -> Column:
                return F.slice(
                    arr,
                    start + 1,
                    F.coalesce(F.get(starts, run_index + 1), F.size(arr)) - start,
                )

            return F.transform(starts, slice_run)

        return bind_once(F.array_compact(F.transform(arr, mark_run_start)), build_runs)

    return bind_once(items, split_array)


def count_at_most(
    sorted_items: Column, value: Column, key: Callable[[Column], Column]
) -> Column:
    """Count the elements whose key is at most ``value`` by binary search. The array must be ascending by ``key``."""
    bits = F.sequence(F.floor(F.log2(F.size(sorted_items) + 1)).cast("int"), F.lit(0))
    steps = F.transform(bits, lambda bit: F.call_function("shiftleft", F.lit(1), bit))

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            key(F.get(sorted_items, count + step - 1)) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def count_where(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy a predicate."""
    return F.size(F.filter(items, predicate))
