"""SQL expressions that build array inputs for models."""

from itertools import accumulate

_PREFIX_SUM_CHUNK_SIZE = 10


def left_pad(array_expr: str, length: int, pad_value: int) -> str:
    """Return the last ``length`` elements, left-padded with ``pad_value`` if the array is shorter."""
    return f"slice(concat(array_repeat({pad_value}, {length}), {array_expr}), -{length}, {length})"


def sparse_to_dense(indices: str, values: str, size: int, fill_value: str) -> str:
    """Build a dense array of length ``size`` with ``values`` at the ascending ``indices`` and ``fill_value`` elsewhere.

    Concatenating runs of the fill value keeps the cost at O(size) rather than O(size * entries).
    """
    fill_runs = f"transform({indices}, (place, i) -> array_repeat({fill_value}, place - coalesce(get({indices}, i - 1), -1) - 1))"
    prefix = f"flatten(zip_with({fill_runs}, {values}, (run, entry) -> array_append(run, entry)))"
    return f"concat({prefix}, array_repeat({fill_value}, {size} - 1 - coalesce(try_element_at({indices}, -1), -1)))"


def prefix_sums(array_expr: str, initial: str) -> str:
    """Return the cumulative sums of an array, starting from ``initial`` and adding strictly left to right.

    Each append copies the accumulator, so sums are appended in chunks. Even so, use this only for short arrays.
    """
    sum_exprs = list(
        accumulate(
            (f" + get(block, {index})" for index in range(_PREFIX_SUM_CHUNK_SIZE)),
            initial="total",
        )
    )
    chunk_sums = (
        f"transform(slice(sums, -1, 1), total -> array({', '.join(sum_exprs[1:])}))[0]"
    )
    chunks = f"transform(sequence(1, greatest(size(own), 1), {_PREFIX_SUM_CHUNK_SIZE}), i -> slice(own, i, {_PREFIX_SUM_CHUNK_SIZE}))"
    padded_sums = f"aggregate({chunks}, array({initial}), (sums, block) -> concat(sums, {chunk_sums}))"
    return (
        f"transform(array({array_expr}), own -> slice({padded_sums}, 2, size(own)))[0]"
    )


def one_hot_label(label: str) -> str:
    """One-hot encode a binary label as ``[1 - label, label]`` for a two-output network. Nulls are preserved."""
    return f"if({label} IS NULL, NULL, array(1D - {label}, double({label})))"
