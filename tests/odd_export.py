"""Generate a small synthetic export covering the edge cases a real export may contain."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count, pairwise
from pathlib import Path

from lakeferry.queries.migration import TYPED_DATABASE
from tests.samples import (
    EDGE_CASE_STRINGS,
    MALFORMED_PAYLOADS,
    EDGE_CASE_PAYLOADS,
    VALUES,
)
from tests.support import write_export, write_table

TEXT, BIT, TINY, SMALL, INT, BIG, MONEY, FRACTION, HUGE, FLOAT, DATE, TIME, BYTES = (
    VALUES
)
XML = ("xml", None, None)
GEOGRAPHY = ("geography", None, None)
TOO_PRECISE = ("decimal", 39, 0)
LEAST, GREATEST = -(2**63), 2**63 - 1

MOVEMENTS_COLUMNS = {
    "Id": BIG,
    "ClienteId": BIG,
    "Año": SMALL,
    "Día": DATE,
    "Registrado": TIME,
    "Código": TEXT,
    "Descripción": TEXT,
    "Cantidad": INT,
    "Importe": MONEY,
    "Tasa": FLOAT,
    "Prioridad": TINY,
    "Anulado": BIT,
    "Firma": BYTES,
    "2019": MONEY,
    "Ficha": XML,
}
SIMPLE_COLUMNS = {"Id": BIG, "Nota": TEXT}

TABLES = {
    ("Ventas", "Movimientos"): MOVEMENTS_COLUMNS,
    ("Ventas", "Facturas"): {
        "Id": BIG,
        "Año": SMALL,
        "a.b": INT,
        "Día": DATE,
        "Total": MONEY,
    },
    ("Ventas", "Guías de Envío"): {
        "Id": BIG,
        "a`b": TEXT,
        'it\'s "x"': HUGE,
        "select": FRACTION,
    },
    ("Ventas", "../up*{a,b}%41"): {
        "Id": BIG,
        " -1_0 ": INT,
        "x=1;(y)": BIT,
        "a\\b": TIME,
    },
    ("Ventas", "Cobros"): {"Id": BIG, "Año": SMALL, "ANO": INT},
    ("Contabilidad", "Asientos"): {
        "Id": BIG,
        "Lugar": GEOGRAPHY,
        "Grande": TOO_PRECISE,
    },
    ("Contabilidad", "_oculta"): {"Id": BIG, "e\u0301": TEXT, "ÀB": TINY},
    ("Contabilidad", ".punto"): {
        "Id": BIG,
        "table_no": INT,
        "fields": TEXT,
        "_metadata": BIT,
    },
    ("almacen", "Pedidos"): SIMPLE_COLUMNS,
    ("almacen", "PEDIDOS"): SIMPLE_COLUMNS,
    ("almacen", "2020"): {
        "Id": BIG,
        "2019": INT,
        "C_2019": XML,
        "_corrupt_record": TEXT,
    },
    ("RRHH", "Clientes"): {"Ficha": XML},
    ("RRHH", "SinColumnas"): {},
    ("dbo", "Bitacora"): {"Id": BIG, "Cuando": TIME, "Tasa": FLOAT, "Activo": BIT},
    ("dbo", ""): SIMPLE_COLUMNS,
    ("ventas", "Movimientos"): SIMPLE_COLUMNS,
    ("D'Vex", "tmp_1"): SIMPLE_COLUMNS,
    ("D'Vex", 'say "x"\\\t😀'): SIMPLE_COLUMNS,
    ("D'Vex", "～"): SIMPLE_COLUMNS,
    ("a/b", "tmp"): SIMPLE_COLUMNS,
    ("", "Reclamos"): SIMPLE_COLUMNS,
    ("Suc_ancha_1", "Ancha"): {
        f"c{i}": source_type for i, source_type in enumerate(list(VALUES) * 9)
    },
    **{(f"suc_a_{n % 4}", f"Tabla{n}"): SIMPLE_COLUMNS for n in range(20)},
}

PARTITION_SPECS = [
    ("Ventas", "Movimientos", " ano,anulado "),
    ("Ventas", "Facturas", "dia, a.b"),
    ("Ventas", "Guías de Envío", "select"),
    ("Ventas", "../up*{a,b}%41", "x=1;(y)"),
    ("Ventas", "Cobros", "ano"),
    ("dbo", "Bitacora", "cuando"),
    ("Contabilidad", "Asientos", "lugar"),
    ("RRHH", "SinColumnas", "id"),
    ("Nadie", "Nada", None),
    *[
        (f"suc_a_{n % 4}", f"Tabla{n}", spec)
        for n, spec in enumerate(
            [None, "", "  ", ",", "id,", "Id", "id,id", "nota,id", "\tid", "nota"]
        )
    ],
]


def write(folder: Path) -> None:
    """Write the export, using a fixed seed so the output is deterministic."""
    rng = random.Random(1)
    source_rows = _generate_source_rows(rng)
    ledger = _generate_ledger(rng)
    write_export(
        folder,
        **_catalog(rng),
        partition_specs=PARTITION_SPECS,
        source_rows=source_rows,
        lake_rows=_generate_lake_rows(rng, source_rows),
        mount_files=_generate_listing(rng),
        ledger_source=ledger,
        ledger_copy=_corrupt_ledger(rng, ledger),
        **_generate_change_log(rng, source_rows),
    )
    typed_rows = [
        (1, text, Decimal("-0.10"), [1.0], {"a": 1}) for text in EDGE_CASE_STRINGS
    ] * 2
    schema = "`Año` tinyint, `a.b c` string, `7` decimal(9,2), v array<float>, m map<string,int>"
    for i, name in enumerate(
        name for names in TYPED_DATABASE.values() for name in names
    ):
        write_table(folder / f"{name}.parquet", typed_rows[: 4 * i], schema)


def _generate_timestamp(rng: random.Random) -> datetime:
    """Pick a timestamp from a small set so ties are common; some fall in a DST gap."""
    hours = rng.randrange(4)
    microseconds = rng.choice([0, -1])
    return datetime(2024, 3, 10, 1) + timedelta(hours=hours, microseconds=microseconds)


def _catalog(rng: random.Random) -> dict[str, list[tuple]]:
    schema_ids = {name: i for i, name in enumerate(dict.fromkeys(s for s, _ in TABLES))}
    objects = [*TABLES, ("Ventas", "SoloEnSys"), ("Nadie", "Renglones")]
    ids = [LEAST, GREATEST, *rng.sample(range(-50, 500), len(objects) - 2)]
    fk_edges = [
        *pairwise(ids[20:]),
        (ids[30], ids[24]),
        (ids[4], ids[20]),
        (ids[0], 9_999),
    ]
    fk_edges += [(rng.choice(ids[:20]), rng.choice(ids[:20])) for _ in range(30)]
    partition_ids = count()
    return {
        "info_tables": [(*name, rng.choice(["BASE TABLE", "VIEW"])) for name in TABLES],
        "info_columns": [
            (
                *name,
                column,
                ordinal,
                data_type,
                "NO" if column == "Id" else "YES",
                -1,
                precision,
                scale,
            )
            for name, columns in {
                **TABLES,
                ("Ventas", "SoloColumnas"): SIMPLE_COLUMNS,
            }.items()
            for ordinal, (column, (data_type, precision, scale)) in enumerate(
                columns.items(), start=1
            )
        ],
        "sys_schemas": [(schema_id, name) for name, schema_id in schema_ids.items()],
        "sys_tables": [
            (
                object_id,
                table,
                schema_ids.get(schema, 99),
                datetime(2020, 1, 1),
                _generate_timestamp(rng),
            )
            for object_id, (schema, table) in zip(ids, objects, strict=True)
        ],
        "sys_partitions": [
            (
                next(partition_ids),
                object_id,
                index_id,
                partition_no,
                0 if i % 11 == 10 else rng.randrange(9),
            )
            for i, object_id in enumerate([*ids[:-8], 9_999])
            for index_id in (i % 2, 2)
            for partition_no in range(1, 4)
        ],
        "sys_foreign_keys": [
            (
                fk_id,
                child_id,
                rng.choice(["Id", "Id", "Año", "Nota"]),
                parent_id,
                "Id",
                fk_id % 9 == 8,
            )
            for fk_id, (child_id, parent_id) in enumerate(fk_edges + fk_edges[-3:])
        ],
    }


def _generate_source_rows(rng: random.Random) -> list[tuple]:
    def generate_value(source_type: tuple) -> str | None:
        valid, malformed = VALUES.get(source_type, (["<a/>", "", "ñ"], []))
        pool = rng.choices([valid, malformed or valid, [None]], [90, 5, 5])[0]
        return rng.choice(pool)

    def generate_payload(columns: dict) -> str:
        fields = [
            (name, generate_value(source_type))
            for name, source_type in columns.items()
            if rng.random() < 0.98
        ]
        if rng.random() < 0.2:
            fields = [("Sobra", "1"), *reversed(fields)]
        compact_options = {"separators": (",", ":"), "ensure_ascii": False}
        return json.dumps(
            dict(fields), **(compact_options if rng.random() < 0.8 else {})
        )

    rows = []
    for i, (name, columns) in enumerate(
        {**TABLES, ("Nadie", "Nada"): SIMPLE_COLUMNS}.items()
    ):
        num_rows = 400 if i == 0 else 40 if i < 20 else rng.choice([0, 1, 9])
        payloads = [generate_payload(columns) for _ in range(num_rows)]
        payloads += [*MALFORMED_PAYLOADS, *EDGE_CASE_PAYLOADS] if i % 7 == 0 else []
        keys = [*range(-3, 2 * num_rows), LEAST, GREATEST]
        for payload in payloads:
            row = (
                rng.choice(keys),
                *name,
                rng.choice([_generate_timestamp(rng), None]),
                payload,
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [
        (key, "Ventas", "Movimientos", None, '{"Id":"1"}') for key in (LEAST, GREATEST)
    ]
    rng.shuffle(rows)
    return rows


def _generate_lake_rows(rng: random.Random, source_rows: list[tuple]) -> list[tuple]:
    renames = {"2019": "C_2019", " -1_0 ": "C_ -1_0 ", "total": "suma"}
    accent_map = str.maketrans("áéíóúñ", "aeioun")

    def to_lake_payload(payload: str | None) -> str | None:
        if payload in MALFORMED_PAYLOADS:
            return payload
        fields = {
            k.lower().translate(accent_map): v for k, v in json.loads(payload).items()
        }
        if fields and rng.random() < 0.1:
            fields[rng.choice(list(fields))] = rng.choice([None, ""])
        return json.dumps(
            {renames.get(name, name): value for name, value in fields.items()}
        )

    rows = []
    for key, schema, table, modified_at, payload in source_rows:
        num_copies = {"dbo": 1, "Contabilidad": 0}.get(
            schema, rng.choice([0, 1, 1, 1, 1, 2])
        )
        key = key // 2 if rng.random() < 0.03 else key
        row = (
            key,
            schema,
            table.lower(),
            "f",
            modified_at,
            _generate_timestamp(rng),
            to_lake_payload(payload),
        )
        rows += [row] * num_copies
    return rows


def _generate_change_log(
    rng: random.Random, source_rows: list[tuple]
) -> dict[str, list[tuple]]:
    """Generate changes to a few hot keys, including tied, uncommitted and unknown transactions."""
    keys = [(schema, table, key) for key, schema, table, *_ in source_rows[:40]]
    keys += [(schema, table, 9_999) for schema, table, _ in keys[:20]]
    changes = [
        (
            n,
            rng.randrange(50),
            *rng.choice(keys),
            n % 3 == 0,
            _generate_timestamp(rng),
            payload,
        )
        for n, payload in enumerate(rng.choices([None, "{", *"abcdefgh"], k=300))
    ]
    transactions = [
        (n, _generate_timestamp(rng), _generate_timestamp(rng) if n % 5 else None)
        for n in range(45)
    ]
    return {
        "source_changes": changes + changes[::7],
        "source_transactions": transactions,
    }


def _generate_listing(rng: random.Random) -> list[tuple]:
    subpaths = [
        "",
        "",
        "_SUCCESS",
        "a.parquet",
        "b\n.parquet",
        ".a.parquet",
        "_b.parquet",
    ]
    subpaths += [
        "c.parquet/",
        "c.parquet/d.parquet",
        "_temporary/_SUCCESS",
        "a.parquet.crc",
    ]
    paths = {
        "/mnt/lake/Ventas/",
        "/mnt/lake/almacen/",
        "/mnt/lake/RRHH",
        "/mnt/lake/DBO/",
    }
    paths |= {"/mnt/lake/", "/mnt/lakes/a/b/", "/mnt/lake/Ventas/facturas"}
    paths |= {
        "/mnt/lake/Ventas/movimientos/",
        "/mnt/lake/Ventas/ida/",
        "/mnt/lake/Nadie/nada/",
    }
    for schema, table in [*TABLES, ("Ventas", "Ida"), ("Nadie", "Nada")]:
        paths |= {
            f"/mnt/lake/{schema}/{table.lower()}/{subpath}"
            for subpath in rng.sample(subpaths, 5)
        }
    return [
        (
            path,
            "name",
            rng.choice([0, 7, 4_096]),
            rng.choice([_generate_timestamp(rng), None]),
        )
        for path in sorted(paths)
    ]


def _generate_ledger_entry(rng: random.Random, entry_id: int) -> tuple:
    column_values = [
        [None, 1, 1, 1, 2, LEAST, GREATEST, rng.randrange(1_000)],
        [None, "", "007", "7", "A/1", " a=b ", "%41", "null"],
        [2019, 2024],
        [None, date(1, 1, 1), date(1900, 1, 1), date(2024, 2, 29), date(9999, 12, 31)],
        [
            None,
            datetime(1, 1, 1),
            datetime(1969, 12, 31, 23, 59, 59, 1),
            _generate_timestamp(rng),
        ],
        [None, Decimal("0.00"), Decimal("-0.10"), Decimal("9999999999999999.99")],
        [None, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, float("nan"), float("-inf")],
        [None, 0, 255],
        [None, True, False],
        EDGE_CASE_STRINGS,
        [None, b"", b"\x00\xff"],
    ]
    return entry_id, *map(rng.choice, column_values)


def _generate_ledger(rng: random.Random) -> list[tuple]:
    ids = [LEAST, *range(-40, 300), *range(2**40, 2**40 + 40), GREATEST]
    entries = [_generate_ledger_entry(rng, entry_id) for entry_id in ids]
    return [
        *entries,
        (5_000, 1, "new", 2021, *[None] * 8),
        (6_000, 1, None, 2022, *[None] * 8),
    ]


def _corrupt_ledger(rng: random.Random, ledger: list[tuple]) -> list[tuple]:
    def mutate_field(entry: tuple) -> tuple:
        index = rng.randrange(1, len(entry))
        return (
            *entry[:index],
            _generate_ledger_entry(rng, 0)[index],
            *entry[index + 1 :],
        )

    corrupted = [
        *ledger[200:-2],
        ledger[-1],
        (7_000, 1, "", 2020, *[None] * 8),
        _generate_ledger_entry(rng, 8_000),
    ]
    for entry in ledger[:200]:
        variants = [
            [entry],
            [],
            [entry, entry],
            [mutate_field(entry)],
            [entry, mutate_field(entry)],
        ]
        corrupted += rng.choices(variants, [6, 1, 1, 2, 1])[0]
    return corrupted
