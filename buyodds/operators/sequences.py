"""Per-user event sequences in log order: recent events for model input, and full histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.functions.arrays import left_pad
from buyodds.functions.event_codes import LEVEL_COLUMNS
from buyodds.operators.ranking import SLICE_COLUMN, Slices, compute_slice_offsets

SEQUENCE_LENGTH = 40
PAD_TOKEN = 0
NO_EVENTS_TOKEN = 4399

# Slice ID for a history that is not split into slices.
_UNCHUNKED = -1
_CHUNK_BITS = 20


def get_latest_events(
    events: DataFrame,
    order_cols: Sequence[str] = ("seq",),
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return each user's latest ``length`` events with a ``recency`` rank, where 1 is the most recent.

    Spark also applies the rank limit map-side (``WindowGroupLimit``, for lengths up to 1,000), so a high-volume user
    adds at most ``length`` rows per task to the shuffle and their full history is never shuffled to one partition.
    """
    order_by_desc = ", ".join(f"{name} DESC" for name in order_cols)
    ranked = events.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY usrid ORDER BY {order_by_desc}) AS recency",
    )
    return ranked.filter(f"recency <= {length}")


def collect_recent_events(
    events: DataFrame,
    order_cols: Sequence[str] = ("seq",),
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Collect each user's latest events into ``recent`` as ``(*order_cols, l1, l2, l3)`` structs, newest first."""
    recent_expr = f"sort_array(collect_list(struct({', '.join([*order_cols, *LEVEL_COLUMNS])})), false) AS recent"
    return (
        get_latest_events(events, order_cols, length)
        .groupBy("usrid")
        .agg(F.expr(recent_expr))
    )


def build_sequence_state(
    events: DataFrame, order_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Build the per-user state needed to update sequences incrementally: ``n_events`` and ``recent``."""
    event_counts = events.groupBy("usrid").agg(F.expr("count(*) AS n_events"))
    return event_counts.join(collect_recent_events(events, order_cols), "usrid")


def merge_tails(tails: DataFrame) -> DataFrame:
    """Merge the ``build_sequence_state`` results of a few log batches per user, regardless of arrival order."""
    return tails.groupBy("usrid").agg(
        F.expr("sum(n_events) AS n_events"),
        F.expr(
            f"slice(sort_array(flatten(collect_list(recent)), false), 1, {SEQUENCE_LENGTH}) AS recent"
        ),
    )


def padded_tokens_expr(
    tokens_expr: str,
    length: int,
    pad_token: int = PAD_TOKEN,
    no_events_token: int = NO_EVENTS_TOKEN,
) -> str:
    """Build SQL to reverse and left-pad one level's newest-first tokens. Null is treated as ``[no_events_token]``."""
    return left_pad(
        f"coalesce(reverse({tokens_expr}), array({no_events_token}))", length, pad_token
    )


def pad_recent_events(
    df: DataFrame,
    length: int = SEQUENCE_LENGTH,
    pad_token: int = PAD_TOKEN,
    no_events_token: int = NO_EVENTS_TOKEN,
) -> DataFrame:
    """Replace ``recent`` with the left-padded token arrays ``l1``, ``l2`` and ``l3``, ordered oldest first.

    A null ``recent`` is treated as a single ``no_events_token``.
    """
    sequence_exprs = (
        f"{padded_tokens_expr(f'recent.{level}', length, pad_token, no_events_token)} AS {level}"
        for level in LEVEL_COLUMNS
    )
    return df.selectExpr("* EXCEPT (recent)", *sequence_exprs)


def with_sequences(
    users: DataFrame, events: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add a padded sequence of each user's latest tokens for each of the three levels."""
    return pad_recent_events(
        users.join(collect_recent_events(events, length=length), "usrid", "left"),
        length,
    )


def assign_event_positions(users: DataFrame, events: DataFrame) -> DataFrame:
    """Number each user's events from 1 in ``seq`` order, returning ``(usrid, pos, l1, l2, l3, n_events)``.

    ``users`` must be deduplicated. A user without events gets one placeholder row. Most histories are numbered in
    a single window partition. Skewed users are numbered per slice, so a user with a third of the log is spread
    across as many tasks as the log itself.
    """
    seq_slices, user_slices = Slices.fit_each(events, ["seq", "usrid"])
    sliced_events = seq_slices.assign(events).withColumn(
        SLICE_COLUMN,
        F.expr(f"if({user_slices.on_a_bound()}, {SLICE_COLUMN}, {_UNCHUNKED})"),
    )
    skewed_offsets = compute_slice_offsets(
        sliced_events.filter(user_slices.on_a_bound()).selectExpr("*", "1 AS n"),
        ["usrid"],
        ["n"],
    )
    user_offsets = (
        users.select("usrid")
        .join(skewed_offsets, "usrid", "left")
        .fillna({SLICE_COLUMN: _UNCHUNKED, "n_before": 0})
    )
    window_spec = f"PARTITION BY usrid, {SLICE_COLUMN} ORDER BY seq"
    return user_offsets.join(sliced_events, ["usrid", SLICE_COLUMN], "left").selectExpr(
        "usrid",
        f"n_before + row_number() OVER ({window_spec}) AS pos",
        *(
            f"coalesce({level}, {NO_EVENTS_TOKEN}) AS {level}"
            for level in LEVEL_COLUMNS
        ),
        f"""coalesce(n_total, count(seq) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
            AS n_events""",
    )


def with_full_histories(users: DataFrame, events: DataFrame) -> DataFrame:
    """Add each user's full token lists ``l1``, ``l2`` and ``l3`` as JSON. Each list must fit in one string value.

    Log chunks are sorted and serialised separately, so only the resulting strings are collected per user.
    """
    csv_exprs = (
        f"array_join(CAST(events.{level} AS array<string>), ',') AS {level}"
        for level in LEVEL_COLUMNS
    )
    histories = (
        events.groupBy("usrid", F.expr(f"shiftright(seq, {_CHUNK_BITS}) AS stretch"))
        .agg(F.expr("sort_array(collect_list(struct(seq, l1, l2, l3))) AS events"))
        .selectExpr("usrid", "stretch", *csv_exprs)
        .groupBy("usrid")
        .agg(F.expr("sort_array(collect_list(struct(stretch, l1, l2, l3))) AS parts"))
    )
    json_exprs = (
        f"'[' || nvl(array_join(parts.{level}, ','), '{NO_EVENTS_TOKEN}') || ']' AS {level}"
        for level in LEVEL_COLUMNS
    )
    return users.join(histories, "usrid", "left").selectExpr(
        "* EXCEPT (parts)", *json_exprs
    )
