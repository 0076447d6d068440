"""Generate a small edge-case dataset. All values and corrupt records are synthetic test data."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltbed.jobs.tables import TABLE_SCHEMAS
from tests.support import avro

NAN = float("nan")
START = datetime(2025, 3, 9, 22, tzinfo=UTC)
IDS = [None, 0, -5, 2**63 - 1, -(2**63), 2**53 + 1, *range(1, 60), *[7] * 30]
GROUPS = [None, -2, 0, 1, 2, 3, 2**40, *[7] * 4]
TEXTS = [
    "",
    " ",
    "null",
    "\\N",
    "007",
    "7",
    "a/b",
    "a%2Fb",
    "..",
    "it's",
    "${env:HOME}",
    "北区",
]
TEXTS += [
    'say "hi"',
    "a\r\nb",
    "x,y\\",
    "{a}*[b]?",
    "}",
    "North",
    "north ",
    "a+b=c:d",
    "🙂",
]
DAYS = [-719163, -719162, -141430, -1, 0, 19000, 2932896, 2932897, 20250303]
MILLIS = [
    0,
    -1,
    -62135596800000,
    -62135596800001,
    253402300799999,
    253402300800000,
    -(2**63),
]
MILLIS += [1741000000000, 1741600000000, 1742600000000, 2**63 - 1]
AMOUNTS_IN_CENTS = [
    0,
    1,
    -1,
    127,
    128,
    -128,
    -129,
    10001,
    99999999,
    -99999999,
    10**8,
    50,
    -50,
    2**63,
]
PARTITIONS = {
    ("accounts", 0): 0,
    ("accounts", 1): 2**32 - 40,
    ("accounts", 2): 2**62,
    ("accounts", 9): 5,
    ("mobile.v2", 0): 2**20 - 9,
    ("partner", 0): 3,
}
OTHER_SCHEMAS = {
    "events": "event_id BIGINT, user_id BIGINT, event_type STRING",
    "lineitem": """l_orderkey BIGINT, l_linenumber INT, l_extendedprice DOUBLE,
        l_returnflag STRING, l_shipdate TIMESTAMP_NTZ""",
}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given rows as Parquet and return the directory; all other tables are empty."""
    for name, ddl in (TABLE_SCHEMAS | OTHER_SCHEMAS).items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


class EdgeCaseTables:
    """Generate tables by sampling small pools of extreme values, so duplicates are frequent."""

    def __init__(self, writer_schemas: list[dict], seed: int = 1) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.writer_schemas = writer_schemas

    def write(self, data_dir: Path) -> str:
        log = self.account_log()
        files = self.account_files()
        broker_partitions = [key for key in PARTITIONS if key != ("accounts", 9)] + [
            ("idle", 0),
            ("idle", 0),
        ]
        return write_tables(
            data_dir,
            account_log=log,
            wire_log=self.wire_log(),
            payment_log=self.payment_log(),
            writer_schemas=self.writer_schemas,
            broker_partitions=[
                {"topic": t, "log_partition": p} for t, p in broker_partitions
            ],
            topic_specs=self.topic_specs(),
            offset_commits=self.offset_commits(log),
            account_catalog=[
                {
                    "group_id": group,
                    "partition_version": version,
                    "registered_at": START,
                }
                for group, version in [
                    (None, 9),
                    (-2, 10),
                    (1, 9),
                    (1, 10),
                    (2, 4),
                    (7, 9),
                    (8, 1),
                ]
            ],
            account_files=files,
            account_mirror=[self.pick(files) for _ in range(120)],
            catalog_listing=self.catalog_listing(),
            app_polls=self.app_polls(),
            events=self.rows(
                300,
                event_id=range(-9, 90),
                user_id=[None, *range(12)],
                event_type=[None, "error", "Error", "error ", *["view"] * 9],
            ),
            lineitem=self.rows(
                300,
                l_orderkey=range(25),
                l_linenumber=[None, 1, 2],
                l_extendedprice=[None, NAN, -1.5, 2.0],
                l_returnflag=[None, "", "A", "a/b"],
                l_shipdate=[
                    None,
                    *(datetime(year, 7, 1) for year in [*range(1996, 2000)] * 3),
                ],
            ),
        )

    def rows(self, n_rows: int, **pools) -> list[dict]:
        return [
            {name: self.pick(pool) for name, pool in pools.items()}
            for _ in range(n_rows)
        ]

    def envelopes(self, start_offsets: dict, n_per_partition: int) -> list[dict]:
        messages = []
        for (topic, partition), offset in start_offsets.items():
            appended_at = START
            for _ in range(n_per_partition):
                position = {
                    "topic": topic,
                    "log_partition": partition,
                    "log_offset": offset,
                }
                messages.append({**position, "appended_at": appended_at})
                offset += self.pick([1, 1, 1, 1, 2, 150, 2**21])
                appended_at += timedelta(hours=self.pick([0, 0, 1, 1, -3, 30]))
                appended_at += timedelta(microseconds=self.pick([0, 1]))
        self.random.shuffle(messages)
        return messages

    def shared_fields(self) -> dict:
        preferences = [
            (key, self.pick([None, *TEXTS])) for key in ("segment", "motto", "Theme")
        ]
        (fields,) = self.rows(
            1,
            id=IDS,
            group_id=GROUPS,
            has_account=[None, True, True, False],
            match_precision_float=[None, NAN, 0.0, -0.0, 0.5],
            match_precision_double=[None, NAN, float("-inf"), 5e-324, 0.1],
            account_level=[None, -(2**31), 3],
            fingertips=[None, b"", bytes(16), bytes(16), b"\xff" * 16],
            friends_ids=[None, [], [None], [1, 2], [2, 1]],
            preferences=[
                None,
                [],
                [("theme", "a"), ("b", "")],
                [("b", ""), ("theme", "a")],
            ]
            + [preferences] * 3,
            personal_record=[None, {}]
            + [{"name": "", "surname": "", "email": self.pick(TEXTS)}] * 4,
            country_code=[None, "", "us", "US", "US", "UK"],
        )
        return fields

    def account_log(self) -> list[dict]:
        amounts = [
            None,
            b"",
            *map(avro.signed_bytes, AMOUNTS_IN_CENTS),
            avro.signed_bytes(-7, 24),
        ]
        raw_pools = {
            "last_visited": [None, *MILLIS],
            "amount_payed": amounts,
            "registration_date": DAYS,
        }
        records = [
            self.shared_fields() | values for values in self.rows(150, **raw_pools)
        ]
        messages = []
        for envelope in self.envelopes(PARTITIONS, 70):
            record = self.pick(records)
            key = self.pick([None, "", f"0{record['id']}", *[str(record["id"])] * 9])
            is_tombstone = self.random.random() < 0.12
            payload = {} if is_tombstone else record
            messages.append(
                {**envelope, **payload, "msg_key": key, "tombstone": is_tombstone}
            )
        last_envelope = {
            "topic": "accounts",
            "log_partition": 0,
            "log_offset": 2**40,
            "appended_at": START,
        }
        return [*messages, {**last_envelope, "msg_key": "999", "tombstone": True}]

    def account_files(self) -> list[dict]:
        converted_fields = self.rows(
            90,
            last_visited=[None, START, datetime.min.replace(tzinfo=UTC), avro.EPOCH]
            + [avro.EPOCH - timedelta(microseconds=1)],
            amount_payed=[None, Decimal("-999999.99"), Decimal("100.01")],
            registration_date=[None, date.min, date.max, date(1969, 12, 31)],
        )
        records = [self.shared_fields() | values for values in converted_fields]
        locations = self.rows(
            300, partition_version=[1, 3, 9, 9, 10, 11], file_name=["a", "b", "c"]
        )
        emptied_partition_rows = [
            {
                "id": record_id,
                "group_id": 8,
                "partition_version": version,
                "file_name": "a",
            }
            for record_id, version in [(999, 1), (998, 2)]
        ]
        return [
            self.pick(records) | location for location in locations
        ] + emptied_partition_rows

    def offset_commits(self, log: list[dict]) -> list[dict]:
        eligible_messages = [m for m in log if m["log_partition"] != 2]
        return [
            {
                **(message := self.pick(eligible_messages)),
                "commit_id": commit_id,
                "consumer_group": self.pick(["loader", "loader", "mirror", "a/b c"]),
                "next_offset": message["log_offset"]
                + self.pick([0, 0, 1, 1, 1, -(2**33), 2**41]),
                "committed_at": START,
            }
            for commit_id in self.random.sample(range(1000), 90)
        ]

    def topic_specs(self) -> list[dict]:
        defaults = {
            "consumer_group": "loader",
            "offset_mode": "earliest",
            "partitions_count": 1,
            "identity_columns": ["id"],
        }
        topic_overrides = {
            "accounts": {
                "max_messages": 2**23,
                "initial_offsets": [(0, -4), (1, 2**32)],
            },
            "mobile.v2": {
                "consumer_group": "new",
                "identity_columns": ["last_visited", "msg_key"],
            },
            "partner": {"consumer_group": "new", "offset_mode": "latest"},
            "idle": {
                "initial_offsets": self.pick(
                    [[None], [(0, None)], [(0, 1), (0, 1)], []]
                )
            },
            "nested": {"identity_columns": ["id", "preferences"]},
            "nameless": {"identity_columns": [None]},
            "Accounts": {},
        }
        return [
            {"topic": topic, **defaults, **overrides}
            for topic, overrides in topic_overrides.items()
        ]

    def avro_value(self, schema):
        match avro.kind(schema):
            case "union":
                branch_index = self.random.randrange(len(schema))
                return branch_index, self.avro_value(schema[branch_index])
            case "record":
                return {f["name"]: self.avro_value(f["type"]) for f in schema["fields"]}
            case "array":
                return [
                    self.avro_value(schema["items"])
                    for _ in range(self.pick([0, 1, 2, 8]))
                ]
            case "map":
                keys = self.random.sample(TEXTS, self.pick([0, 1, 5]))
                return {key: self.avro_value(schema["values"]) for key in keys}
            case "enum":
                return self.pick(schema["symbols"])
            case "bytes" | "fixed":
                size = schema.get("size") if isinstance(schema, dict) else None
                candidates = [
                    *AMOUNTS_IN_CENTS,
                    -(2**63) - 1,
                    10**38 - 1,
                    1 - 10**38,
                    10**38,
                    -(2**127),
                    10**30,
                ]
                number = self.pick(
                    [n for n in candidates if abs(n).bit_length() < 8 * (size or 17)]
                )
                padded = avro.signed_bytes(number, size or self.pick([None, 20]))
                return padded if size else self.pick([b"", *[padded] * 9])
        pools = {
            "null": [None],
            "boolean": [True, False],
            "int": [7, *DAYS],
            "long": [7, 1, 2, *MILLIS],
            "float": [NAN, 0.25],
            "double": [-1e300, 0.1],
            "string": TEXTS,
        }
        return self.pick(pools[avro.kind(schema)])

    def written(self, subject: str) -> tuple[int, dict, dict]:
        entry = self.pick(
            [row for row in self.writer_schemas if row["subject"] == subject]
        )
        schema = json.loads(entry["schema_text"])
        return entry["schema_id"], schema, self.avro_value(schema)

    def wire_log(self) -> list[dict]:
        messages = self.envelopes({("profiles", 0): 0, ("profiles", 1): 2**33}, 120)
        for message in messages:
            schema_id, schema, record = self.written("profiles-value")
            frame = avro.encode_frame(schema_id, avro.to_binary(schema, record))
            byte_index = self.random.randrange(len(frame))
            corrupt_frames = [
                None,
                b"",
                frame[:byte_index],
                b"\x01" + frame,
                avro.encode_frame(-3, b""),
                frame + b"x",
            ]
            corrupt_frames.append(
                frame[:byte_index] + b"\xff" + frame[byte_index + 1 :]
            )
            message["frame"] = self.pick([self.pick(corrupt_frames), frame])
        return messages

    def payment_log(self) -> list[dict]:
        messages = self.envelopes({("payments", 0): 0, ("refunds", 1): 2**33}, 120)
        for message in messages:
            schema_id, schema, record = self.written("payments-value")
            body = json.dumps(
                self.mistyped(avro.to_json_value(schema, record), keep=True)
            )
            corrupt_bodies = [
                None,
                "",
                "null",
                "[]",
                "42",
                body[:-1],
                f"{body} x",
                f"{body},{body}",
            ]
            message["body"] = self.pick(
                [self.pick(corrupt_bodies), *[body] * 5, f" {body}\n"]
            )
            message["schema_id"] = self.pick([None, 9000, *[schema_id] * 20])
        return messages

    def mistyped(self, value, keep: bool = False):
        if not keep and self.random.random() < 0.06:
            ambiguous_union = {"card": {}, "long": 1}
            return self.pick(
                [None, "12", 12, 1.5, True, 2**63, "€", [], [1], {}, ambiguous_union]
            )
        if isinstance(value, dict):
            return {
                k: self.mistyped(v)
                for k, v in value.items()
                if self.random.random() > 0.03
            }
        return (
            [self.mistyped(item) for item in value]
            if isinstance(value, list)
            else value
        )

    def catalog_listing(self) -> list[dict]:
        values = [
            "",
            "7",
            "007",
            "a+b",
            "50%",
            "%2",
            "a%252Fb",
            "%e9%3D",
            "x=y",
            "a\nb",
            "北区",
        ]
        key_segments = [
            f"k%3Ax={value}" for value in [*values, "__HIVE_DEFAULT_PARTITION__"]
        ]
        version_segments = [
            f"partition_version={n}" for n in (9, 10, "010", "", -1, "1\n", "٣", 10**9)
        ]
        paths = {
            "",
            "partition_version=1",
            "k/partition_version=1",
            "k=1//partition_version=1",
        }
        for _ in range(200):
            partition_key = self.random.sample(key_segments, self.pick([1, 1, 3]))
            paths.add("/".join([*partition_key, self.pick(version_segments)]))
        return [
            {
                "table_name": self.pick("ab"),
                "partition_path": path,
                "registered_at": START,
            }
            for path in sorted(paths)
        ]

    def app_polls(self) -> list[dict]:
        statuses = [None, {}, {"application_state": {}}] + [
            {
                "application_state": {
                    "state": state,
                    "error_message": self.pick([None, "", "oom"]),
                },
                "submission_attempts": attempts,
                "driver_info": self.pick([None, {"pod_name": "pod"}]),
            }
            for state in ("", "SUBMITTED", "running", "RUNNING", "FAILED")
            for attempts in (1, 2)
        ]
        polls = []
        for app_id in range(25):
            poll_no = self.pick([-3, 1, 2**16 - 4])
            status = self.pick(statuses)
            for _ in range(self.pick([1, 12, 12, 60])):
                status = self.pick([status, status, self.pick(statuses)])
                poll = {
                    "app_id": app_id,
                    "poll_no": poll_no,
                    "polled_at": START + timedelta(seconds=self.random.randrange(500)),
                    "app_name": "loader",
                    "app_namespace": "jobs",
                    "poll_error": self.pick(["", "timeout", *[None] * 25]),
                    "status": status,
                }
                polls += [poll] * self.pick([1, 1, 1, 3])
                poll_no += self.pick([1, 1, 1, 1, 2, 2**16])
        self.random.shuffle(polls)
        return polls
