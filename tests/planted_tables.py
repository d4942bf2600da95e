"""Synthetic user and order tables with known predictive signals and a few edge-case rows."""

from pathlib import Path

import numpy as np
import pandas as pd

from buyodds.sources.schemas import ATTRIBUTES

NUM_LABELLED_USERS = 1500
NUM_TEST_USERS = 200
NUM_ORDERS = 600


def _generate_user_tables(
    rng: np.random.Generator, ids: np.ndarray
) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """Generate user attributes, an event log and purchase labels.

    Buyers tend to have a high ``v1`` and to end on token 2 rather than 1. Both tokens always occur equally often.
    """
    labels = (rng.random(len(ids)) < 0.4).astype("int32")
    users = pd.DataFrame(
        0.5, index=pd.Index(ids, name="usrid"), columns=list(ATTRIBUTES)
    )
    users = users.assign(
        v1=1.5 * labels + rng.normal(size=len(ids)),
        v2=1e9 + rng.normal(size=len(ids)),
        v3=np.nan,
    )
    users.iloc[:3, 0] = [np.nan, np.inf, -np.inf]
    events = [(None, "1-1-1"), (ids[0], None), (ids[0], "1-2"), (-1, "9-9-9")]
    for user_id, label in zip(ids, labels, strict=True):
        if user_id % 10:
            tokens = [1, 1, 2, 2] if label == (rng.random() < 0.85) else [2, 2, 1, 1]
            events += [
                (user_id, f"{token}-{token}-{token}")
                for token in [*rng.integers(3, 6, 2), *tokens]
            ]
    event_log = (
        pd.DataFrame(events, columns=["usrid", "evt_lbl"])
        .astype({"usrid": "Int64"})
        .reset_index(names="seq")
    )
    return (
        pd.concat([users, users[:5]]).reset_index(),
        event_log.sample(frac=1, random_state=0),
        labels,
    )


def _generate_orders(rng: np.random.Generator, first_id: int) -> pd.DataFrame:
    label = (rng.random(NUM_ORDERS) < 0.2).astype("int32")
    amount = 2 * label + rng.normal(size=NUM_ORDERS)
    income = rng.choice([1, 2, 3, -1, np.nan, np.inf], NUM_ORDERS)
    ids = first_id + np.arange(NUM_ORDERS)
    return pd.DataFrame({"order_id": ids}).assign(
        label=label, target=label, amount=amount, income=income, spare=-1.0
    )


def write_synthetic_tables(output_dir: Path) -> None:
    """Write the five user tables and the two order tables as Parquet files."""
    rng = np.random.default_rng(11)
    train_ids = np.arange(NUM_LABELLED_USERS + 2)
    train_agg, train_log, labels = _generate_user_tables(rng, train_ids)
    test_agg, test_log, _ = _generate_user_tables(
        rng, 10_000 + np.arange(NUM_TEST_USERS)
    )
    train_flg = pd.DataFrame(
        {
            "usrid": [*train_ids, -7],
            "flag": pd.array([*labels[:-2], None, -1, 1], "Int32"),
        }
    )
    orders = _generate_orders(rng, 0)
    unlabelled = _generate_orders(rng, NUM_ORDERS)[:5].assign(label=np.int32(2))
    # New orders duplicate the first 100 orders with new IDs and reordered columns.
    new_orders = orders[:100].assign(order_id=np.arange(10_000, 10_100), promo=0.1)
    new_orders = new_orders[["income", "promo", "order_id", "amount"]]
    tables = {
        "train_agg": train_agg,
        "train_log": train_log,
        "train_flg": train_flg,
        "test_agg": test_agg,
        "test_log": test_log,
        "order_features": pd.concat([orders, unlabelled]),
        "new_orders": pd.concat([new_orders, new_orders[:5]]),
    }
    for name, table in tables.items():
        table.to_parquet(output_dir / f"{name}.parquet", index=False)
