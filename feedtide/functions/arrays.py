"""Array expressions with near-linear cost in the array length."""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this many keys, a linear search per entry is faster than sorting.
_MAX_LINEAR_SEARCH_KEYS = 48


def filter_entries_by_keys(entries: str, keys: str, key_expr: str = "entry") -> Column:
    """Filter the ``entries`` array to those whose key is in ``keys``, an array of distinct, non-null values.

    ``key_expr`` is a SQL expression for the key of an ``entry``. ``array_contains`` scans all keys for each
    entry, so for large arrays the entry positions are instead sorted by key along with a start and an end
    sentinel for each requested key. The entries between each pair of sentinels are kept.
    """
    start_pos, end_pos = -1, f"size({entries})"
    sentinels = f"flatten(transform({keys}, k -> array((k AS key, {start_pos} AS place), (k AS key, {end_pos} AS place))))"
    keyed_positions = (
        f"transform({entries}, (entry, n) -> ({key_expr} AS key, n AS place))"
    )
    range_starts, range_ends = (
        f"filter(sequence(0, size(places) - 1), n -> places[n] = {pos})"
        for pos in (start_pos, end_pos)
    )
    range_indices = f"flatten(zip_with({range_starts}, {range_ends}, (low, high) -> sequence(low, high)))"
    matches = f"transform(filter({range_indices}, n -> places[n] NOT IN ({start_pos}, {end_pos})), n -> {entries}[places[n]])"
    # Wrap the sorted positions in a single-element array so they are evaluated only once.
    sort_search = f"transform(array(sort_array(concat({sentinels}, {keyed_positions})).place), places -> {matches})[0]"
    linear_search = f"filter({entries}, entry -> array_contains({keys}, {key_expr}))"
    return F.expr(
        f"IF(least(size({keys}), {end_pos}) <= {_MAX_LINEAR_SEARCH_KEYS}, {linear_search}, {sort_search})"
    )
