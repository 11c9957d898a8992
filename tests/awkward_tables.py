"""Small versions of all input tables, covering edge cases and malformed data.

All rows are synthetic test data, and the corrupted text is intentional.
"""

import json
import math
import random
from datetime import datetime, timedelta
from seedsift.schema import CLASSES, CSV_HEADER, MEASURES

NAN, INF = math.nan, math.inf
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
MODELS = (
    "logistic_regression",
    "knn",
    "random_forest",
    "boosted_trees",
    "handmade_gnb",
)
# One hour before the daylight saving gap in New York, where 02:00-03:00 does not exist.
START = datetime(2025, 3, 9, 1)

_DIRTY_CELLS = (
    *(
        None,
        "",
        " ",
        "?",
        " ? ",
        "??",
        "NA",
        "NaN",
        "null",
        "-inf",
        "Infinity",
        "1e999",
        "1e-999",
    ),
    *(
        ".5",
        "5.",
        "-0",
        "0",
        "+7",
        "-.5e-3",
        "1,234",
        "0.76 cm",
        "3CM",
        "4 mm",
        "\t2",
        "2\n",
        "1e",
    ),
    *(
        "0x1p3",
        "1d",
        "1.2.3",
        "--4",
        "\N{FULLWIDTH DIGIT ONE}",
        'say "hi", 8',
        "back\\slash 9",
    ),
    "remark " * 1000 + "12.5",
)
_DIRTY_LABELS = (
    *(
        None,
        "",
        " ",
        "sira",
        " Sira\t",
        "S3K3R",
        "h0r0z\n",
        "SI RA",
        "S\N{LATIN SMALL LETTER I WITH ACUTE}RA",
    ),
    *(
        "\N{NO-BREAK SPACE}CALI\N{IDEOGRAPHIC SPACE}",
        "\N{ZERO WIDTH SPACE}CALI",
        "UNKNOWN",
        "it's",
    ),
)
_EDGE_CASE_NAMES = (
    "KNN",
    "knn ",
    "",
    "a/b=c",
    "007",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
)
_SPLITS = ("train",) * 7 + ("val", "test", "test", "Train", "")


def _maybe_replace(rng: random.Random, value, replacements, probability: float = 0.15):
    return rng.choice(replacements) if rng.random() < probability else value


def _duplicate_and_shuffle(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows shuffled, with some duplicated and one repeated many times."""
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_measures(rng: random.Random, class_index: int) -> dict[str, float]:
    return {name: rng.gauss(10 * i + class_index, 2) for i, name in enumerate(MEASURES)}


def _random_raw_measures(rng: random.Random, class_index: int) -> dict[str, str | None]:
    measures = _random_measures(rng, class_index).items()
    return {
        name: _maybe_replace(rng, f"{value:.5f}", _DIRTY_CELLS)
        for name, value in measures
    }


def _make_specimens(rng: random.Random) -> list[dict]:
    """Build specimens whose train split has a missing class, an all-missing measure and a constant one."""
    rows = []
    for _ in range(160):
        class_index = rng.randrange(len(CLASSES))
        row = _random_raw_measures(rng, class_index) | {
            "split": rng.choice(_SPLITS) if class_index != 1 else "test"
        }
        if row["split"] == "train":
            row |= {"extent": "?", "shape_factor4": "0.1"}
        rows.append(
            row
            | {
                "class_label": _maybe_replace(
                    rng, CLASSES[class_index], _DIRTY_LABELS, 0.3
                )
            }
        )
    hot_row = next(row for row in rows if row["split"] == "train") | {
        "area": "0",
        "class_label": "SIRA",
    }
    rows += [hot_row] * 70
    rows += [
        hot_row | {"area": "-0.0 px", "class_label": "sira "},
        hot_row | {"class_label": "CALI"},
    ]
    rows += [hot_row | {"split": "test"}] * 3 + [
        {"split": "val", "class_label": "HOROZ"}
    ]
    ids = rng.sample(range(-50, 1000), len(rows))
    lot_ids = (rng.choice((None, 1, 1, 1, rng.randrange(40))) for _ in rows)
    return [
        row | {"row_id": id_, "lot_id": lot_id}
        for row, id_, lot_id in zip(rows, ids, lot_ids)
    ]


def _make_measurements(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(150):
        class_index = rng.randrange(len(CLASSES))
        row = {
            name: _maybe_replace(
                rng, value, (None, NAN, INF, -INF, 0.0, -0.0, -value, 10 * value)
            )
            for name, value in _random_measures(rng, class_index).items()
        }
        row["split"] = rng.choice(_SPLITS)
        if row["split"] == "train":
            row |= {"extent": NAN, "shape_factor4": 0.1}
            row["solidity"] = _maybe_replace(rng, None, [row["solidity"]], 0.05)
        invalid_labels = (
            None,
            "MIXED",
            "sira",
            "",
            "it's ${x}",
            "\N{GREEK SMALL LETTER ALPHA}",
        )
        rows.append(
            row
            | {"class_label": _maybe_replace(rng, CLASSES[class_index], invalid_labels)}
        )
    hot_row = next(row for row in rows if row["split"] == "train")
    rows += [hot_row | {"class_label": label} for label in CLASSES * 9]
    rows += [hot_row | {"split": "test", "class_label": "NEW"}]
    ids = rng.sample(range(-50, 1000), len(rows))
    return [row | {"measurement_id": id_} for row, id_ in zip(rows, ids)]


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(minutes=rng.choice((0, 59, 60, 90, 120, 1379, 1380, 4000)))


def _make_scans(rng: random.Random) -> list[dict]:
    scans = [
        _random_raw_measures(rng, rng.randrange(7))
        | {"scanned_at": _random_timestamp(rng)}
        for _ in range(50)
    ]
    scans.append({"scanned_at": START - timedelta(days=400)})
    return [
        scan | {"scan_id": n, "lot_id": n % 3 or None} for n, scan in enumerate(scans)
    ]


def _make_split_files(rng: random.Random) -> list[dict]:
    def to_csv_line(fields, quote_all: bool = False) -> str:
        texts = ((field or "").replace("\n", " ") for field in fields)
        return ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if quote_all or set(text) & set(',"')
                else text
            )
            for text in texts
        )

    def make_records(count: int, quote_all: bool = False) -> list[str]:
        labels = (
            _maybe_replace(rng, "SEKER", _DIRTY_LABELS, 0.4) for _ in range(count)
        )
        return [
            to_csv_line([*_random_raw_measures(rng, 0).values(), label], quote_all)
            for label in labels
        ]

    header = to_csv_line(CSV_HEADER)
    valid = to_csv_line([*map(str, range(16)), "CALI"])
    dirty_lines = [
        valid + ",",
        valid[2:],
        " ",
        "," * 16,
        header,
        "#" + valid,
        valid,
        valid,
        "," * 30000,
    ]
    invalid_headers = (header.lower(), header + ",", header + ",Area", " " + header)
    texts = [
        "\n".join([header, *make_records(30), "", *dirty_lines, ""]),
        BOM + "\r\n".join([to_csv_line(CSV_HEADER, True), *make_records(30, True)]),
        "\n\r\n" + header + "\r\n" + valid + "\r\n",
        *("", "\n\n", BOM, header, valid, " \n" + header),
        *(invalid_header + "\n" + valid for invalid_header in invalid_headers),
        to_csv_line(CSV_HEADER[::-1]) + "\n" + valid,
        to_csv_line(["a,b", 'c"d', "", "x", "x", *CSV_HEADER[5:]]),
    ]
    splits = ("train", "", "a/b", *_SPLITS)
    return [
        {
            "file_id": n,
            "file_path": f"drop/{n}.csv",
            "split": splits[n],
            "file_text": text,
        }
        for n, text in enumerate(texts)
    ]


def _make_predictions(rng: random.Random) -> list[dict]:
    def random_label() -> str | None:
        return _maybe_replace(
            rng, rng.choice(CLASSES[2:]), (None, "sira", "", "accuracy")
        )

    edge_case_probs = (None, [], [0.5] * 6, [0.1] * 8, [1.0] * 7, [0.0] * 7)
    edge_case_probs += tuple([0.1] * 6 + [last] for last in (None, NAN, -0.1, 1.1))
    return [
        {
            "prediction_id": n,
            "eval_id": rng.choice((1, 1, 1, 2, 3)),
            "model_key": _maybe_replace(rng, rng.choice(MODELS[:2]), _EDGE_CASE_NAMES),
            "split": rng.choice(("train", "test", "test", "val", "Test")),
            "true_label": random_label(),
            "predicted_label": random_label(),
            "probabilities": _maybe_replace(
                rng, [rng.random() for _ in CLASSES], edge_case_probs, 0.4
            ),
            "scored_at": _random_timestamp(rng),
        }
        for n in range(500)
    ]


def _make_log_record(rng: random.Random, record_id: int, *metrics: str) -> dict:
    """Build a log record from low-cardinality values so keys repeat and metrics and timestamps tie."""
    values = (0.25, 0.5, 0.90625, 0.91305, 1.0)
    return {
        "record_id": record_id,
        "run_id": rng.choice((1, 1, 1, 2, 3, 99, rng.randrange(4, 18))),
        "model_key": _maybe_replace(rng, rng.choice(MODELS), _EDGE_CASE_NAMES),
        "written_at": _random_timestamp(rng),
        **{
            name: _maybe_replace(rng, rng.choice(values), (None, NAN, INF), 0.3)
            for name in metrics
        },
    }


def _make_model_results(rng: random.Random) -> list[dict]:
    metrics = (
        "train_accuracy",
        "train_macro_f1",
        "test_accuracy",
        "test_macro_f1",
        "train_seconds",
    )
    timings = (
        None,
        [],
        [None],
        [NAN, INF],
        [0.5],
        [0.4, None, 0.1],
        [3.0, 1.0, NAN, 2.0, -INF],
    )
    return [
        _make_log_record(rng, n, *metrics, "test_macro_recall")
        | {
            "engineered_features": rng.random() < 0.6,
            "inference_timings": rng.choice(timings),
            "test_rows": rng.choice((None, 0, -1, 10, 10, 20)),
            "model_bytes": rng.choice((None, 0, 2**20, 2**40)),
        }
        for n in range(250)
    ]


def _make_loss_records(rng: random.Random) -> list[dict]:
    return [
        _make_log_record(rng, n, "train_loss", "val_loss")
        | {"epoch": rng.randrange(-1, 9)}
        for n in range(300)
    ]


def _make_result_files() -> list[dict]:
    train_profile = {
        "rows": 12,
        "columns": "17",
        "duplicate_rows": 1.5,
        "missing": {
            "Perimeter": 3,
            "perimeter": 4,
            "Solidity": None,
            "a.b": True,
            "": 1e2,
        },
        "class_counts": {"SIRA": 2, "CALI": [1]},
        "numeric_summary": {
            "Area": {"mean": -1.25e-7, "25%": 3, "sum": 1, "std": None},
            "x": 5,
        },
        "other": 1,
    }
    profile = json.dumps(
        {"train": train_profile, "val": [1], "Test": {"rows": 2, "missing": [1]}},
        indent=1,
    )
    profiles = (
        profile,
        profile[:-9],
        profile + " x",
        profile + ",1",
        profile + "\n",
        "",
        None,
    )
    profiles += ("[1]", "7", "{}", '{"train": {"rows": "5", "duplicate_rows": -2}}')
    confusion_csvs = (
        ",A,B\nA,1,0\nB,,007\nB,1\n\nA,1,0\nC,1.0, 2\nD,-1," + "9" * 19 + "\nE,1,2,3",
        BOM + '"","A,1","B""2"\r\n"A,1","3","' + "9" * 18 + '"\r\n',
        *("", None, ",A", "only\none"),
    )
    lines = [f"f{n % 11},0.{n % 4}" for n in range(16)]
    lines += [
        "x,",
        "x,1e999",
        "x,NaN",
        "x, 1",
        "x,1,2",
        "x",
        '"a,b","5e-1"',
        "B,.3",
        ",9.",
    ]
    importance_csvs = (
        "\n".join(["feature,importance", *lines]),
        BOM + '"feature","importance"\r\nb,-0\r\na,0\r\nc,-1\r\n',
        *(
            "Feature,importance\na,1",
            "feature,importance,\na,1",
            "feature,importance",
            "",
            None,
        ),
    )
    files = [
        (run_id, "data_profile.json", text) for run_id, text in enumerate(profiles, 1)
    ]
    files += [
        (run_id, "confusion_knn.csv", text)
        for run_id, text in enumerate(confusion_csvs, 1)
    ]
    files += [
        (run_id, "feature_importance_a_b.csv", text)
        for run_id, text in enumerate(importance_csvs, 1)
    ]
    malformed_names = (
        "confusion_.csv",
        "confusion_knn.csv.bak",
        "Confusion_knn.csv",
        "confusion_a.csv\n",
    )
    files += [
        (1, name, confusion_csvs[0])
        for name in (*malformed_names, "confusion_a\n.csv.csv")
    ]
    required_names = (
        "model_comparison.csv",
        "robustness.csv",
        "feature_ablation.csv",
        "loss_history.csv",
    )
    files += [(run_id, name, None) for run_id in (1, 99) for name in required_names]
    files += [
        (2, "Robustness.csv", ""),
        (2, "loss_history.csv ", ""),
        (2, required_names[0], ""),
    ]
    return [
        {"file_id": n, "run_id": run_id, "file_name": name, "file_text": text}
        for n, (run_id, name, text) in enumerate(files)
    ]


def _make_result_tables() -> list[dict]:
    header = (
        "engineered_features,test_accuracy,,model_key,train_accuracy,accuracy_gap,epoch"
    )
    lines = [
        "TRUE,.5,x,knn,1,0.5,3",
        "true,0.25,x,knn,1.,.7500024,",
        'false,1e308,,"a,b",-1e308,0,0',
    ]
    lines += [
        "true, 1,,c,1e999,NaN,0",
        "1,1,,d,1,0,0",
        "true,1,,,1,0,0",
        "true,1",
        header,
        "",
    ]
    comparison_csv = "\r\n".join([header, *lines])
    robustness_lines = [
        "0.1,label,knn,1",
        "1.0E-01,label,knn,2",
        "-0,a,knn,3",
        "0,a,knn,",
        "x,a,knn,5",
        "1,,k,6",
    ]
    loss_lines = [
        "knn,01,1",
        "knn,1,2",
        "knn,-1,3",
        "knn,1234567890,4",
        "knn,999999999,5",
        "knn,,6",
    ]
    tables = [
        (
            1,
            "model_comparison.csv",
            "model_key,engineered_features,outdated\nknn,true,1",
        ),
        (1, "model_comparison.csv", BOM + comparison_csv),
        (
            1,
            "feature_ablation.csv",
            "model_key,engineered_features,test_accuracy\nknn,True,0.250003",
        ),
        (
            1,
            "robustness.csv",
            "\n".join(
                ["strength,noise_type,model_key,accuracy_drop", *robustness_lines]
            ),
        ),
        (1, "loss_history.csv", "\n".join(["model_key,epoch,val_loss", *loss_lines])),
        (1, "Robustness.csv", comparison_csv),
        (2, "model_comparison.csv", comparison_csv),
        (
            3,
            "model_comparison.csv",
            "model_key,engineered_features,model\nknn,true,Nearest",
        ),
    ]
    invalid_csvs = (
        None,
        "",
        header,
        comparison_csv.upper(),
        "test_accuracy," + comparison_csv,
    )
    tables += [
        (run_id, "feature_ablation.csv", text)
        for run_id, text in enumerate(invalid_csvs, 2)
    ]
    return [
        {"table_id": n, "run_id": run_id, "file_name": name, "file_text": text}
        for n, (run_id, name, text) in enumerate(tables)
    ]
