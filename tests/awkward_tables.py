"""Edge-case versions of the sample tables, with skewed keys, duplicates, boundary values and multiple files per table.

All rows added here, including the malformed codes and lines, are synthetic test data.
"""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from buyodds.sources.schemas import REQUIRED_COLUMNS

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -1.0, -0.0, 0.0]
EDGE_CASE_CODES = [
    None,
    "",
    "--",
    "1-2",
    "1-2-",
    "1-2-3-",
    "1-2-3\n",
    "1-2-3 ",
    "+1-2-3",
    "1-2-4400",
    "4399-4399-4399",
    "0-0-0",
    "7-7-7",
    "１-２-３",
    "0" * 50 + "7-08-009",
    "1-2-" + "9" * 30,
    "1-2-3-" + "x" * 5000,
]
EDGE_CASE_RUN_NAMES = [
    "",
    " ",
    "a/b=c",
    "A/B=C",
    "café",
    "cafe\u0301",
    'tab\t"quote",comma',
    "null",
    "x" * 400,
]
EDGE_CASE_STRINGS = [None, "", "APP ", "it's", "back\\slash", "x" * 3000]


def _inject_edge_case_numbers(
    rows: list[dict], rng: random.Random, columns: list[str], fraction: float
) -> None:
    for row in rows:
        row.update(
            {
                name: rng.choice(EDGE_CASE_NUMBERS)
                for name in columns
                if rng.random() < fraction
            }
        )


def _with_skewed_duplicates(rows: list[dict], *key_cols: str) -> list[dict]:
    """Deduplicate by key, then repeat the first row until its duplicates make up a third of the table."""
    unique_rows = list(
        {tuple(row[name] for name in key_cols): row for row in rows}.values()
    )
    return unique_rows + unique_rows[:1] * (len(unique_rows) // 2)


def _inject_log_edge_cases(
    rows: list[dict], rng: random.Random, hot_user_id: int
) -> None:
    for row in rng.sample(rows, len(rows) // 3):
        row["usrid"] = hot_user_id
    for row, code in zip(
        rng.sample(rows, 3 * len(EDGE_CASE_CODES)), 3 * EDGE_CASE_CODES, strict=True
    ):
        row["evt_lbl"] = code
    for row, seq in zip(rows, [-(2**63), -1, 0, 2**63 - 2, 2**63 - 1], strict=False):
        row.update(seq=seq, usrid=hot_user_id)


def _build_edge_case_files() -> dict[str, list[str | None]]:
    header = "\t".join(["USRID", *(f"V{i}" for i in range(1, 31))])
    values = [
        "1.",
        ".5",
        "+1e-3",
        "-0",
        "1e999",
        "1e",
        ".",
        "0x1",
        "1d",
        " 1",
        "inf",
        "nan",
        "NULL",
        "NA",
        "1_0",
        "٣",
    ]
    user_ids = ["9" * 18, "9" * 19, "-2", "﻿2"]
    return {
        "z/train_agg.csv": [
            header,
            *(
                "\t".join([str(user_id), *[value] * 30])
                for user_id, value in enumerate(values)
            ),
        ],
        "z/train_flg.csv": [
            "﻿FLAG\tUSRID\tFLAG\r",
            "1\t0\tx\r",
            "0\t001\t\r",
            "1\t1\t",
            "01\t2\t",
            "1\t3\t",
        ],
        "Z/train_flg.csv": [
            "USRID\tFLAG",
            "3\t0",
            "\r",
            "2\t1\r\r",
            *(f"{user_id}\t1" for user_id in user_ids),
        ],
        "z/train_log.csv": [
            "USRID\tEVT_LBL",
            *(f"1\t{code}" for code in EDGE_CASE_CODES if code and "\n" not in code),
        ],
        "é/test_log.csv": ["EVT_LBL\tUSRID", *(f"{i}-1-2\t5" for i in range(50))],
        "headless/train_log.csv": [None, "1\t1-2-3"],
        "header_only/test_log.csv": ["USRID\tEVT_LBL"],
        "z/retrain_log.csv": ["USRID\tEVT_LBL", "1\t1-2-3"],
    }


def _build_edge_case_runs(rng: random.Random) -> list[dict]:
    scores = [
        *EDGE_CASE_NUMBERS,
        1.0,
        -3.5,
        1e30,
        0.005,
        0.015,
        0.07,
        0.29,
        0.57,
        math.nextafter(0.57, 1),
        0.99,
        0.995,
    ]
    rows = [
        {"usrid": user_id, "run_name": name, "label": rng.choice([0, 1, 0, 1, 2, None])}
        | {"net_score": rng.choice(scores), "tree_score": rng.choice(scores)}
        for name in EDGE_CASE_RUN_NAMES
        for user_id in range(30)
    ]
    return [
        *rows,
        {
            "usrid": 1,
            "run_name": "lone",
            "label": 1,
            "net_score": 0.5,
            "tree_score": None,
        },
    ]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Write edge-case versions of the tables in ``source_dir`` to ``target_dir``, preserving key constraints."""
    rng = random.Random(7)
    source_tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet") for name in REQUIRED_COLUMNS
    }
    tables = {name: table.to_pylist() for name, table in source_tables.items()}
    for name in ("train_agg", "test_agg", "order_features", "new_orders"):
        _inject_edge_case_numbers(
            tables[name],
            rng,
            [
                field.name
                for field in source_tables[name].schema
                if field.type == pa.float64()
            ],
            0.02,
        )
    for row, value in zip(tables["order_features"], EDGE_CASE_STRINGS, strict=False):
        row.update(channel=value, device=value)
    tables["value_codes"] += [
        {"col_name": "channel", "raw_value": "it's", "new_code": -1},
        {"col_name": "income", "raw_value": "1", "new_code": 5},
    ]
    labeled_ids = {row["usrid"] for row in tables["train_flg"] if row["flag"] in (0, 1)}
    _inject_log_edge_cases(
        tables["train_log"],
        rng,
        min(labeled_ids & {row["usrid"] for row in tables["train_agg"]}),
    )
    _inject_log_edge_cases(tables["test_log"], rng, tables["test_agg"][0]["usrid"])
    tables["test_agg"] += tables["train_agg"][:3]
    for name in ("train_agg", "test_agg", "train_flg"):
        tables[name] = _with_skewed_duplicates(tables[name], "usrid")
    tables["new_orders"] = _with_skewed_duplicates(tables["new_orders"], "order_id")
    tables["scored_rows"] = _with_skewed_duplicates(
        tables["scored_rows"] + _build_edge_case_runs(rng), "run_name", "usrid"
    )
    tables["delivery_lines"] += [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in _build_edge_case_files().items()
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]
    for name, rows in tables.items():
        rng.shuffle(rows)
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], source_tables[name].schema)
            pq.write_table(
                table, target_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
