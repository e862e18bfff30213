"""Small edge-case tables with nulls, ties, duplicates, hot keys and boundary values.

All rows are synthetic, including the deliberately malformed payloads and log lines.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from churnlake.schemas import FEATURES
from tests.helpers import write_part

NAN, INF = math.nan, math.inf
END = datetime(2025, 4, 1, tzinfo=UTC)

VALID_REQUEST = {
    "Age": 41,
    "Gender": "Female",
    "Tenure": 17,
    "Usage_Frequency": 9,
    "Support_Calls": 3,
    "Payment_Delay": 11,
    "Subscription_Type": "Basic",
    "Contract_Length": "Monthly",
    "Total_Spend": 410.5,
    "Last_Interaction": 6,
}
VALID_SNAPSHOT = {
    "customer_id": 1,
    **{
        feature.bronze_name: VALID_REQUEST[feature.request_name] for feature in FEATURES
    },
    "churn": 0,
    "ingest_date": date(2025, 3, 1),
    "created_at": datetime(2025, 3, 1, tzinfo=UTC),
}

_CATEGORICAL_VALUES = {
    "gender": [
        "Male",
        "Female",
        "Male",
        "Female",
        "male",
        "1.9",
        "-0.5",
        " Female",
        "",
        None,
    ],
    "subscription_type": [
        "Basic",
        "Standard",
        "Premium",
        "Basic",
        "\tpremium\xa0",
        "None",
        "😀",
        "\uff21",
        None,
    ],
    "contract_length": [
        "Monthly",
        "Quarterly",
        "Annual",
        "Monthly",
        "semi-annual",
        'a,"b"\nc',
        None,
    ],
}
_INTEGER_VALUES = {
    "age": [17, 18, 25, 30, 44, 65, 66, 100, 101, None],
    "tenure": [-1, 0, 1, 12, 13, 24, 36, 37, 100, 120, 121, None],
    "usage_frequency": [-1, 0, 1, 5, 12, 30, 31, None],
    "support_calls": [0, 1, 2, 4, 6, 10, 25, None],
    "payment_delay": [0, 0, 0, 3, 30, None],
    "last_interaction": [1, 15, 30, 400, None],
}
_SPEND_VALUES = [
    -5.0,
    0.0,
    100.0,
    250.0,
    250.25,
    333.5,
    500.0,
    750.0,
    751.0,
    1e6,
    NAN,
    None,
]
_METRIC_VALUES = [0.0, 1.0, 2.0, 5.0, 8.0, 13.0, 40.5, 100.0, NAN, INF, None]
_SCORE_VALUES = [0.0, 0.5, 0.79, 0.8, 0.8, 0.85, 0.9, 0.9, NAN, INF, None]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write every table as two files in shuffled order."""
    rng = random.Random(seed)
    generators = {
        "customer_events": _generate_events,
        "topic_messages": _generate_messages,
        "customer_exports": _generate_exports,
        "scoring_requests": _generate_requests,
        "prediction_log": _generate_prediction_log,
        "drift_baseline": _generate_baseline,
        "training_runs": _generate_runs,
        "model_versions": _generate_model_versions,
        "api_calls": _generate_api_calls,
        "metric_samples": _generate_metric_samples,
        "statsd_lines": _generate_statsd_packets,
        "container_logs": _generate_container_logs,
    }
    for table, generate_rows in generators.items():
        rows = generate_rows(rng)
        rng.shuffle(rows)
        write_part(output_dir, table, rows[::2])
        write_part(output_dir, table, rows[1::2])


def _sample_fields(chance, **field_values):
    return {name: chance.choice(values) for name, values in field_values.items()}


def _sample_nullable_map(chance, **field_values):
    """Like ``_sample_fields``, but the map may have missing entries or be null."""
    entries = {
        name: value
        for name, value in _sample_fields(chance, **field_values).items()
        if chance.random() < 0.9
    }
    return entries if chance.random() < 0.95 else None


def _with_duplicates(chance, rows):
    return rows + chance.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)


def _generate_events(chance):
    days = [
        date(2025, 1, 15),
        date(2025, 1, 31),
        date(2025, 2, 1),
        date(2025, 3, 1),
        date(2025, 4, 1),
    ]
    timestamps = [
        *(datetime(day.year, day.month, day.day, tzinfo=UTC) for day in days),
        END - timedelta(days=5),
        None,
    ]
    field_values = {
        **_INTEGER_VALUES,
        **_CATEGORICAL_VALUES,
        "total_spend": _SPEND_VALUES,
        "churn": [0, 0, 1, 1, 1, 2, -1, None],
    }
    rows = [
        _sample_fields(
            chance, **field_values, ingest_date=[*days, None], created_at=timestamps
        )
        | {
            "customer_id": chance.choice(
                [7, chance.randrange(200), chance.randrange(200)]
            ),
            "seq": seq,
        }
        for seq in range(500)
    ]
    return _with_duplicates(chance, rows)


def _make_corrupted_json(chance, document, edge_values):
    """Serialize a document with random fields changed, renamed or dropped.

    Occasionally returns None, malformed JSON or a non-object JSON value instead.
    """
    document = dict(document)
    for name in chance.sample(
        list(document), min(len(document), chance.choice([0, 0, 1, 1, 3]))
    ):
        value = document.pop(name)
        for key_variant in chance.choice(
            [[name], [name], [name], [], [name.lower()], [name.upper(), name.lower()]]
        ):
            document[key_variant] = chance.choice([value, str(value), *edge_values])
    text = json.dumps(document)
    return (
        text
        if chance.random() < 0.9
        else chance.choice([None, "", "null", "7", text[:-9], f"[{text}]", text + "x"])
    )


def _generate_messages(chance):
    timestamps = [
        "2025-04-01T00:00:00",
        "2025-03-27T00:00:00Z",
        "2025-04-02T01:02:03.000004-07:00",
        "2025-02-30T00:00:00",
    ]
    edge_values = [None, 19.9, "-3.5", "2e1", 1e30, "n/a", " 4", "007", True]

    def make_payload():
        snapshot = VALID_SNAPSHOT | _sample_fields(
            chance,
            created_at=timestamps,
            ingest_date=["2025-04-01"] * 5 + ["2025-4-1", None],
        )
        return _make_corrupted_json(
            chance,
            snapshot | _sample_fields(chance, customer_id=range(260), age=[17, 30, 50]),
            edge_values,
        )

    return [
        {"msg_offset": offset, "msg_time": END, "msg_value": make_payload()}
        for offset in range(300)
    ]


def _generate_exports(chance):
    numeric_values = {
        name: [*values, 2.75, NAN, INF] + values[1:5] * 5
        for name, values in _INTEGER_VALUES.items()
    }
    field_values = {
        **numeric_values,
        **_CATEGORICAL_VALUES,
        "total_spend": _SPEND_VALUES,
        "churn": [0.0, 1.0] * 5 + [2.0, NAN, None],
    }
    metadata_values = {
        "source_file": ["train_1.csv", "test_1.csv"],
        "exported_at": [END],
        "customer_id": [*range(150), None],
    }
    return [
        _sample_fields(chance, **field_values, **metadata_values) | {"row_id": row_id}
        for row_id in range(400)
    ]


def _generate_requests(chance):
    def make_single_body():
        edge_values = [
            None,
            34.0,
            20.5,
            "1e1",
            -1,
            5000,
            "x",
            "female",
            True,
            [1],
            {"Age": 1},
        ]
        return _make_corrupted_json(chance, VALID_REQUEST, edge_values)

    def make_batch_body():
        return chance.choice(
            [
                make_single_body(),
                "[]",
                *["[" + ",".join(make_single_body() or "null" for _ in range(3)) + "]"]
                * 4,
            ]
        )

    def make_lookup_body():
        customer_id = str(chance.choice([7, chance.randrange(200)]))
        return _make_corrupted_json(
            chance,
            {"customer_id": customer_id},
            [None, int(customer_id), f"\xa0{customer_id}\n", f"0{customer_id}", " "],
        )

    body_factories = (
        [("single", make_single_body)] * 150
        + [("batch", make_batch_body)] * 40
        + [("customer_id", make_lookup_body)] * 80
    )
    return [
        {
            "request_id": i,
            "received_at": END + timedelta(hours=i),
            "endpoint": endpoint,
            "body": make_body(),
        }
        for i, (endpoint, make_body) in enumerate(body_factories)
    ]


def _generate_scored_row(chance):
    numeric_values = {
        f.name: [
            *_INTEGER_VALUES.get(f.bronze_name, _SPEND_VALUES),
            INF,
            chance.uniform(0, 90),
        ]
        for f in FEATURES
    }
    low_cardinality_values = {
        "payment_delay_days": [0.0, 3.0, 30.0, None],
        "last_interaction_days": [4.0, NAN],
    }
    return _sample_fields(
        chance,
        **(numeric_values | low_cardinality_values | _CATEGORICAL_VALUES),
        prediction=[0, 1],
        churned=[0, 1, 0, 1, 2, None],
    )


def _generate_prediction_log(chance):
    timestamps = [
        "2025-03-01 23:59:59",
        "2025-03-02 00:00:00",
        "2025-03-03T00:00:00",
        "2025-03-31 20:00:00",
    ] * 3
    timestamps += [
        "2025-02-30 10:00:00",
        "2025-03-05",
        " 2025-03-05 10:00:00",
        "",
        None,
    ]
    field_values = {"logged_at": timestamps, "model_tag": ["a", "a", "b", None]}
    return [
        _generate_scored_row(chance)
        | _sample_fields(
            chance,
            **field_values,
            p_churn=[*_SCORE_VALUES, 1.0, *[chance.random()] * 6],
        )
        | {"log_id": n}
        for n in range(300)
    ]


def _generate_baseline(chance):
    return [_generate_scored_row(chance) | {"row_id": row_id} for row_id in range(150)]


def _generate_runs(chance):
    timestamps = [datetime(2025, 3, 29, hour, tzinfo=UTC) for hour in (20, 21, 22)]

    def make_run(index):
        points = [
            _sample_fields(
                chance,
                iter=[*range(0, 200, 25), None],
                f1=_SCORE_VALUES,
                logloss=_SCORE_VALUES,
            )
            for _ in range(9)
        ]
        return _sample_fields(
            chance,
            run_id=[f"run{index}"],
            experiment=[
                "churn_decision_tree",
                "churn_boost_fixed",
                "churn_random_forest",
                "sandbox",
            ],
            status=["FINISHED", "FINISHED", "FINISHED", "FAILED", "finished"],
            start_time=timestamps,
            end_time=[*timestamps, None],
            tags=[
                _sample_nullable_map(
                    chance,
                    task=["churn_prediction"] * 2 + [None],
                    source_run_id=[f"run{n}" for n in range(40)],
                )
            ],
            params=[_sample_nullable_map(chance, max_depth=["6", None])],
            metrics=[
                _sample_nullable_map(
                    chance,
                    **dict.fromkeys(
                        ("training_f1_score", "test_accuracy", "f1_score"),
                        _SCORE_VALUES,
                    ),
                )
            ],
            curve=[[*points, None], points, [], None],
        )

    return [make_run(i) for i in range(150)]


def _generate_model_versions(chance):
    field_values = {
        "run_id": [*(f"run{i}" for i in range(45)), None],
        "stage": ["Production", "production", "None", None],
        "aliases": [[], None, ["staging"], ["champion", None], ["shadow"]],
        "created_at": [END, END - timedelta(days=1)],
    }
    version_counts = {"long": 40, **{f"model{i}": 2 for i in range(15)}}
    return [
        _sample_fields(chance, **field_values)
        | {"model_name": name, "version": version}
        for name, count in version_counts.items()
        for version in chance.sample(range(1, 120), count)
    ]


def _generate_timestamp(chance, lookback_seconds):
    """Return a random timestamp in the lookback period before ``END``, often exactly on a window boundary."""
    return END - timedelta(
        seconds=chance.randrange(0, lookback_seconds, 15),
        microseconds=chance.choice([0, 0, 1, -1]),
    )


def _generate_api_calls(chance):
    field_values = {
        "method": ["GET", "POST"],
        "path": [
            "/predict/",
            "/predict/batch",
            "/predict/by-customer-id",
            "/predict",
            "",
        ],
        "status_code": [200, 200, 499, 500, 599, 600, None],
        "duration_s": [0.0, 0.005, 0.0051, 0.07, 0.3, 1.0, 5.0, 60.0, NAN, INF, None],
        "batch_size": [0, 1, 7, 1000, 1001, None],
        "churn_count": [0, 1, 4, None],
        "no_churn_count": [0, 2, None],
        "lookup_status": ["success", "error", "Success", None],
    }
    calls = [
        _sample_fields(chance, **field_values)
        | {"call_id": call_id, "ts": _generate_timestamp(chance, 5400)}
        for call_id in range(200)
    ]
    return _with_duplicates(chance, calls)


def _generate_metric_samples(chance):
    bucket_metric = "http_request_duration_seconds_bucket"
    series = [
        *[
            ("node_cpu_seconds_total", {"mode": [mode]})
            for mode in ("idle", "idle", "user")
        ],
        *[
            (f"node_memory_Mem{kind}_bytes", {})
            for kind in ("Available", "Total", "Total")
        ],
        *[
            (
                f"node_network_{direction}_bytes_total",
                {"device": ["eth0", "eth0", "lo"]},
            )
            for direction in ("receive", "transmit")
        ],
        (
            "node_filesystem_avail_bytes",
            {
                "fstype": ["tmpfs", "devtmpfs"],
                "mountpoint": ["/srv/run", "/run/x", "/"],
            },
        ),
        *[
            (bucket_metric, {"le": [bound]})
            for bound in ("0.1", "1", "1.0", "2.5", "+Inf", "inf")
        ],
        *[("a_scheduler_heartbeat_total", {})] * 2,
        *[
            ("http_requests_total", {"status_code": [code]})
            for code in ("200", "503", "5000")
        ],
        *[("up", {})] * 2,
    ]
    rows = [
        {
            "series_id": series_id,
            "ts": ts,
            "metric": metric,
            "labels": _sample_nullable_map(
                chance,
                job=["node", "node", None],
                instance=["one", "one", "two"],
                **labels,
            ),
            "reading": chance.choice(_METRIC_VALUES),
        }
        for series_id, (metric, labels) in enumerate(series)
        for ts in sorted({_generate_timestamp(chance, 1500) for _ in range(30)})
    ]
    return _with_duplicates(chance, rows)


def _generate_statsd_packets(chance):
    def make_line():
        dag_id = chance.choice(["load", "load", "fit", ""])
        task_id = chance.choice([*"abcdefghijkl", "a.b", "a b"])
        value = chance.choice(
            [
                "0",
                "1",
                "2",
                str(chance.randrange(999)),
                "12.5",
                "0123456789",
                "-1",
                "1e3",
            ]
        )
        lines = [
            *[f"airflow.ti.finish.{dag_id}.{task_id}.failed:{value}|c"] * 4,
            *[f"airflow.dagrun.duration.success.{dag_id}:{value}|ms"] * 4,
            f"airflow.ti.finish.{dag_id}.{task_id}.upstream_failed:{value}|c",
            f"airflow.ti.start.{dag_id}.{task_id}:{value}|c",
            f"airflow.dagrun.duration.{chance.choice(['failed', 'queued'])}.{dag_id}:{value}|ms",
            f"airflow.dagrun.schedule_delay.{dag_id}:{value}|{chance.choice(['ms', 'ms', 'g'])}",
            f"airflow.pool.{chance.choice(['open', 'used'])}_slots.{dag_id}:{value}|g",
            f"airflow.{chance.choice(['scheduler.heartbeat', 'dagrun_duration_seconds', 'x|y'])}:{value}|ms",
            chance.choice(
                [None, "", "airflow.scheduler_heartbeat:1|c\n", ":1|c", "a:1|h"]
            ),
        ]
        return chance.choice(lines)

    timestamps = [
        END,
        END - timedelta(days=1),
        END - timedelta(minutes=1),
        END - timedelta(minutes=2),
    ]
    return [
        {"packet_id": packet_id, "ts": chance.choice(timestamps), "line": make_line()}
        for packet_id in range(600)
    ]


def _generate_container_logs(chance):
    field_values = {
        "ts": [END, END - timedelta(hours=1)],
        "container": [
            "/scoring-1",
            "/airflow-",
            "/node_exporter",
            "/node_exporter_old",
            "//airflow-1",
            "/",
            "x",
            None,
        ],
        "compose_service": ["api", None],
        "compose_project": ["p", None],
        "log_stream": ["stdout", None],
        "line": ["started", "two\nlines", "", None],
    }
    return [_sample_fields(chance, **field_values) for _ in range(100)]
