"""Synthetic edge-case values and payloads for the tests. Many are intentionally malformed."""

# Maps each source type (data_type, precision, scale) to (valid values, malformed values).
VALUES = {
    ("nvarchar", None, None): (
        [
            "",
            " ",
            "a",
            "A ",
            "007",
            "NULL",
            "null",
            'say "hi"',
            "a\\b",
            "x\r\ny",
            "\t",
            "😀",
            "ñ",
        ]
        + ['","', "\x00", "long " * 3_000, "long " * 3_000 + "!"],
        [],
    ),
    ("bit", None, None): (["0", "1"], ["", "2", "true", "01", " 1", "1\n"]),
    ("tinyint", 3, 0): (
        ["0", "-0", "007", "99", "100", "127", "128", "0200", "255"],
        ["", "-1", "256", "+1", "1.0", " 1", "1 ", "1\n", "٣"],
    ),
    ("smallint", 5, 0): (
        ["-32768", "32767", "9999", "00000001"],
        ["32768", "-32769", "-", "1e3"],
    ),
    ("int", 10, 0): (
        ["-2147483648", "2147483647", "1", "2"],
        ["2147483648", "1_000", "12,50"],
    ),
    ("bigint", 19, 0): (
        ["1", "2", "3", "-9223372036854775808", "9223372036854775807", "0" * 50 + "1"],
        ["9223372036854775808", "-9223372036854775809", "1L", "0x1"],
    ),
    ("decimal", 14, 2): (
        [
            "0",
            "-0.5",
            "12.50",
            "999999999999.99",
            "-999999999999",
            "0000000000000001.10",
        ],
        [
            "",
            ".5",
            "5.",
            "1.234",
            "1.230",
            "1000000000000",
            "-1000000000000.0",
            "1e2",
            "+1.0",
        ],
    ),
    ("numeric", 38, 38): (
        ["0", "-0." + "9" * 38, "00.1"],
        ["1", "1.0", "0." + "0" * 39],
    ),
    ("numeric", 38, 0): (["9" * 38, "-" + "9" * 38], ["1" + "0" * 38, "1.0"]),
    ("float", 53, None): (
        ["0.25", "0.1", "-3", "1e3", "1E-400", "-2.5e+10", "16777217", "3e38"],
        [
            "",
            "1e309",
            "9" * 400,
            "NaN",
            "Infinity",
            ".5",
            "1.",
            "1e",
            "1f",
            "1d",
            "0x1p3",
        ],
    ),
    ("date", None, None): (
        [
            "2024-02-29",
            "2023-01-31",
            "0001-01-01",
            "1582-10-10",
            "9999-12-31",
            "2021-06-15",
        ],
        [
            "",
            "0000-01-01",
            "0000-00-00",
            "2023-02-29",
            "1900-02-29",
            "2023-04-31",
            "2023-13-01",
        ]
        + ["2023-1-1", "2023-01-01 ", "2023-01-01T00", "10000-01-01"],
    ),
    ("datetime", None, None): (
        [
            "2024-03-10 02:30:00.000",
            "0001-01-01 00:00:00.000",
            "9999-12-31 23:59:59.997",
        ],
        [
            "2024-01-01",
            "2024-01-01 24:00:00.000",
            "2024-01-01 23:59:60.000",
            "2024-01-01 10:00:00",
        ]
        + [
            "2024-01-01T10:00:00.000",
            "2023-02-29 10:00:00.000",
            "2024-01-01 10:00:00.0000",
        ],
    ),
    ("varbinary", None, None): (
        ["", "00", "aBcD", "ff" * 6_000],
        ["0", "0g", "0x00", "00\n"],
    ),
}

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    '"Id"',
    "[]",
    '[{"Id":"1"}]',
    '{"Id":"1"',
    '{"Id":"1',
    '{"Id":1}',
    '{"Id": 1 }',
    '{"Id":true}',
    '{"Id":["1"]}',
    '{"Id":{"a":"1"}}',
    '{"Id":"1","Id":"1"}',
    '{"Id":"1","\\u0049d":"2"}',
    '{"Id":"1"} x',
    '{"Id":"1"}{"Id":"2"}',
    "{'Id':'1'}",
    '{Id:"1"}',
    '{"Id":"a\nb"}',
    '{"Id":"\\x"}',
]

EDGE_CASE_PAYLOADS = {
    "{}": {},
    ' {\n"Id" :\t"1" , "x": null}\r\n': {"Id": "1", "x": None},
    '{"\\u0049d":"\\u0032"}': {"Id": "2"},
    '{"id":"1","Id":"2"}': {"id": "1", "Id": "2"},
    '{"":"\\/\\ud83d\\ude00"}': {"": "/😀"},
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "NULL",
    "\\N",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "#1",
    "007",
]
EDGE_CASE_STRINGS += [
    "\n",
    "\r",
    "a\r\nb",
    "\u2028",
    "\x85",
    "\ufeffa",
    "a\x00b",
    "😀",
    "long " * 9_000,
]
