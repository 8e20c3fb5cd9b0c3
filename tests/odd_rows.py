"""Small input tables covering edge cases. All names, addresses and malformed lines are synthetic test data."""

from datetime import datetime, timedelta
from math import inf, nan

import numpy as np

from tests.support import build_line_rows

_random = np.random.default_rng(7)
_START = datetime(2025, 1, 5, 0, 10)

INVALID_NUMBERS = [
    "",
    "NA",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "1d",
    "2f",
    "0x1p3",
    "1_0",
    "1.2.3",
    "-",
    ".",
    "e5",
    "1e",
]
INVALID_NUMBERS += ["--1", "1-", "\t1", "1\n", "١", "1 "]
EDGE_CASE_NUMBERS = ["+1", "-0", ".5", "5.", "007", "1E+2", "-2.5e-3", "1e-999"]
INVALID_INTEGERS = ["4.0", "4e1", "4 1", "four", "+", "٤", "9223372036854775808"]
EDGE_CASE_INTEGERS = [
    "+4",
    "-0",
    "007",
    "2147483647",
    "-2147483648",
    "2147483648",
    "9223372036854775807",
]


def _observations() -> list[tuple]:
    def sample_normal(num_rows: int) -> np.ndarray:
        return np.trunc(_random.normal(40, 10, (num_rows, 4)) * 100) / 100

    studies = {study_id: sample_normal(30) for study_id in range(1, 9)}
    studies[1] = sample_normal(160)
    studies[1][:, 3] += studies[1][:, :3] @ [2, -1, 0.5]
    studies[2][:, 0] = 0.1
    studies[3][:, 3] = 7.7
    studies[4][:, 1] = 2 * studies[4][:, 0] + 1
    studies[5][:, 2] += 5_000_000
    studies[6][:, 3] = 4 - 3 * studies[6][:, 0]
    values = {study_id: rows.tolist() for study_id, rows in studies.items()}
    values[7] = [[x1, x2, None, y] for x1, x2, _, y in values[7]]
    values[8] = [[x1, x2, x3, None] for x1, x2, x3, _ in values[8]]
    values |= {
        -9: sample_normal(1).tolist(),
        0: sample_normal(2).tolist(),
        11: sample_normal(3).tolist(),
        2**62: sample_normal(4).tolist(),
    }
    values[12] = [[None] * 4, [nan] * 4]
    values[1] += [
        [invalid if i == pos else 40.0 + i for i in range(4)]
        for pos in range(4)
        for invalid in (None, nan, -inf)
    ]

    delays = [
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(minutes=-5),
        timedelta(days=40),
    ]
    rows = []
    for study_id, measurements in values.items():
        for measurement in measurements:
            index = len(rows)
            observed_at = _START + timedelta(
                days=7 * (index % 17), hours=23 * (index % 2)
            )
            delay = (
                delays[index % 9] if index % 9 < len(delays) else timedelta(seconds=30)
            )
            rows.append(
                (
                    index - 5,
                    study_id,
                    None if index % 23 == 4 else observed_at,
                    observed_at + delay,
                    *measurement,
                )
            )
    for index, boundary in enumerate(
        [datetime(2025, 3, 1), datetime(2025, 4, 1), datetime(2025, 3, 9, 2, 30)], 1000
    ):
        rows.append((index, 1, boundary, boundary, 41.0, 38.0, 45.0, 110.0))
    rows.append(
        (2000, 13, datetime(2025, 4, 9), datetime(2025, 4, 9), 35.0, 45.0, 40.0, 50.0)
    )
    return rows + rows[::11] + [rows[3]] * 20


def _supplied_models() -> list[tuple]:
    valid_params = [50.0, 3.0, -2.0, 1.0, 40.0, 41.0, 39.0, 10.0, -9.0, 11.0]
    early = datetime(2025, 1, 1)
    late = datetime(2025, 2, 1)
    models = [
        (1, late, valid_params),
        (1, late, [51.0, *valid_params[1:]]),
        (1, early, valid_params),
        (99, early, valid_params),
    ]
    models += [
        (study_id, early, [1.0, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0])
        for study_id in (2, 5, 7, 8)
    ]
    for pos, invalid in [(0, None), (1, nan), (5, inf), (7, 0.0), (8, -0.0), (9, None)]:
        models += [
            (study_id, late, [*valid_params[:pos], invalid, *valid_params[pos + 1 :]])
            for study_id in (2, 3)
        ]
    return [
        (study_id, model_id, saved_at, *params)
        for model_id, (study_id, saved_at, params) in enumerate(models)
    ]


def _vector_pairs() -> list[tuple]:
    vectors = [
        None,
        [],
        [3.0],
        [0.1] * 3,
        [0.0, -0.0],
        [1.0, 2.0, 4.0],
        [7.0, 5.0, 1.0, 9.0],
        [1.0, 3.0, None],
    ]
    vectors += [
        [nan, 1.0],
        [2.0, 1.0, inf, -inf],
        [5e6 + 0.25, 5e6, 5e6 + 1],
        _random.normal(size=3000).tolist(),
    ]
    return [
        (len(vectors) * i + j, v, w)
        for i, v in enumerate(vectors)
        for j, w in enumerate(vectors)
    ]


def _embeddings() -> list[tuple]:
    matrix = _random.normal(size=(20, 64))
    matrix[:, 1], matrix[:, 2], matrix[:, 3] = (
        0.1,
        -2 * matrix[:, 0],
        matrix[:, 3] + 1e5,
    )
    vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([invalid] + [1.0] * 63 for invalid in (None, nan, inf)),
        *matrix.tolist(),
    ]
    return [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors + vectors[-2:])]


def _purchases() -> list[tuple]:
    early = datetime(2025, 3, 9, 2, 30)
    late = datetime(2025, 3, 9, 3, 10)
    datetime_fields = ("2025-03-04", "10:15", "CET")
    return [
        *[(1, 1, *datetime_fields, 10.0, early)] * 3,
        (2, 1, *datetime_fields, 5.0, late),
        (2, 2, *datetime_fields, 99.0, early),
        (3, 2, *datetime_fields, 20.0, early),
        (3, 3, *datetime_fields, nan, late),
        (4, None, *datetime_fields, 7.0, early),
        (4, 4, *datetime_fields, 7.0, early),
        (5, 5, *datetime_fields, -3.0, early),
        (5, 4, *datetime_fields, -2.0, early),
        (6, None, None, None, None, 0.1, early),
        (6, None, "\U0001f600", "", " utc", 0.1, early),
        (6, None, "￮", None, "", 0.1, early),
        (7, None, "", "", "", 0.1, early),
        (8, 77, *datetime_fields, 4.0, early),
        (9, 6, *datetime_fields, None, early),
        (10, 6, *datetime_fields, -inf, early),
    ]


def _format_point(label: object, features: list) -> str:
    return f"{label},{' '.join(map(str, features))}"


def _point_files() -> dict[str, list[str]]:
    features = np.trunc(_random.normal(size=(90, 8)) * 1000) / 1000
    lines = [
        _format_point(row.sum() + 3 + _random.normal(), row.tolist())
        for row in features
    ]
    valid = [1, 0, -1, 0.5, 1, 0, 2, 0.25]
    edge_cases = [
        _format_point(text, valid) for text in INVALID_NUMBERS + EDGE_CASE_NUMBERS
    ]
    edge_cases += [
        _format_point(1, [*valid[:3], text, *valid[4:]])
        for text in [*INVALID_NUMBERS, "+1", ".5"]
    ]
    edge_cases += [
        _format_point(1, valid[:7]),
        _format_point(1, valid + [1]),
        _format_point(1, valid * 400),
        _format_point(1, [2]),
        "1,",
        "1",
        ",",
        "",
        "  ",
    ]
    edge_cases += [
        lines[0] + "   ",
        " " + lines[0],
        lines[0] + "\t",
        lines[0].replace(",", ", "),
        lines[0].replace(" ", ","),
    ]
    files = {
        f"{name}.data": lines[index::9]
        for index, name in enumerate([*"bZ0aé_", "￮", "\U0001f600", "a/b"])
    }
    return files | {"odd.data": edge_cases, "all-bad.data": ["?"]}


_BODY_HEADER = "id,width,height,depth,material,color"

_MEASUREMENT_FILES = {
    "good.csv": [
        "a,1,2,3",
        '"b, ""two""", 2 ,1e0,5',
        ',3,"4",6',
        '"",5,3, -1',
        "a,1,2,3",
        "",
        "  ",
        " c ,4,9,2",
    ],
    "numbers.csv": [
        f"n,{text},{index},{index % 3}"
        for index, text in enumerate(INVALID_NUMBERS + EDGE_CASE_NUMBERS)
    ],
    "bad.csv": ["id,x1,x2,y", "a,1,2", "a,1,2,3,", "a;1;2;3", ",,,", "\t"],
    "blank.csv": [""],
    "one.csv": [None, '"' + "long, " * 5000 + '",1,2,3'],
    "constant.csv": [f"c,0.1,{x},{x * x}" for x in range(7)],
    "collinear.csv": [f"c,{x / 10},{3 * x / 10},{x * x}" for x in range(7)],
}

_PAIR_FILES = {
    "good.txt": [
        "1 4",
        "1 7",
        "3 9 further",
        "3 12 ",
        "4 11",
        "4 12",
        "5 17",
        "6 13",
        "6 18",
        "7 17",
    ],
    "numbers.txt": [
        f"{text} {index}"
        for index, text in enumerate(INVALID_NUMBERS + EDGE_CASE_NUMBERS)
    ],
    "bad.txt": [" 1 2", "1  2", "1\t2", "1,5 2", "1", "# note", "", "  "],
    "one.txt": ["2 3"],
    "zeros.txt": ["0 1", "-0 2", "0.0 4"],
    "constant x.txt": ["0.1 1", "0.1 2", "0.1 4"],
    "dir/constant-y.txt": ["1 0.1", "2 0.1", "4 0.1"],
    "": ["1 1", "2 4"],
    "100%: é\U0001f600=" + "long" * 80: ["-1 1", "2 5", "2 4"],
}

_BODY_FILES = {
    "good.csv": [
        _BODY_HEADER,
        "14000000001,1,2,3,oak,red",
        "14000000001,1,2,3,oak,red",
        ' 2 , 0 ,-2,1e1,"steel, 2"" thick",Red',
        '3,"1.5",2,3,,',
        '4,1,2,3,"",""',
        "5,1,2,3, oak , red ",
        "5,1,2,3,back\\slash,red\r",
        "6,1cm,2,3,oak,red",
        "7,1,NaN,3,oak,red",
        "8,1,2,,oak,red",
        "9,1,2,3",
        "10,1,2,3,oak,red,spare",
        "",
        "  ",
        _BODY_HEADER,
    ],
    "ids.csv": [
        _BODY_HEADER.upper(),
        *(
            f"{text},1,1,2,tin,blue"
            for text in ["", *INVALID_INTEGERS, *EDGE_CASE_INTEGERS]
        ),
    ],
    "swapped.csv": ['"id", width,height ,depth,color,material', "1,1,2,3,red,oak"],
    "twice.csv": ["id,id,height,depth,materİal,colour", "1,2,3,4,oak,red"],
    "no-header.csv": [None, "1,1,2,3,oak,red"],
    "data-as-header.csv": ["1,1,2,3,oak,red"],
    "blank-header.csv": ["", "1,1,2,3,oak,red"],
}

_STUDENT_FILES = {
    "good.tsv": [
        "Al\tMath\t18",
        "Al\tMath\t18",
        "\t\t19",
        '"Bo\tmath\t20\tmore',
        "Cy\tMath \t21",
        "",
        " ",
        "\t",
    ],
    "bad.tsv": [
        "Di\tMath",
        "Di Math 18",
        "Di\tMath\t 18",
        "Di\tMath\t18 ",
        "Di\tMath\t",
    ],
    "ages.tsv": [f"Ed\tLaw\t{text}" for text in INVALID_INTEGERS + EDGE_CASE_INTEGERS],
}

_PEOPLE_FILES = {
    "a.txt": [
        "Al, 29",
        " Al ,\t29\t,more",
        ",51",
        "Bo",
        "Lee, Bo, 3",
        '"Cy",4',
        "a,,b,,",
        "",
        " ",
        ",,",
        ", ,",
    ],
    "ages.txt": [f"Ed,{text}" for text in INVALID_INTEGERS + EDGE_CASE_INTEGERS]
    + ["," * 5000 + "x,"],
    "a.csv": [
        "name,age",
        "Al,29",
        "Al,\t29",
        '"Lee, ""Bo""", 3',
        ",",
        "Cy, ",
        '"","7"',
        "Di,1,2",
        "name,age",
        "",
    ],
    "swapped.csv": ['"AGE" , Name', "29,Al"],
    "ages.csv": [
        None,
        *(f"Ed,{text}" for text in INVALID_INTEGERS + EDGE_CASE_INTEGERS),
    ],
    "a.json": [
        '{"name":"Al","age":29}',
        ' { "age" : 51 , "name" : " Al\\u00e9\\n\\"" } ',
        '{"name":"\\ud83c\\udf3f","age":50,"tags":["a"],"score":1,"flag":true,"mixed":1}',
        '{"age":9223372036854775807,"tags":[],"score":1.5,"flag":false,"mixed":"one","alias":null}',
        '{"name":null,"age":null,"guardian":{"name":"Bo","age":70},"huge":9223372036854775808}',
        '{"Name":"Cy","AGE":60,"a.b":1e3,"":{}}',
        '{"name":"","age":-1}',
        "{}",
        *(
            f'{{"name":"Ed","age":{text}}}'
            for text in ['"61"', "61.0", "6e1", "true", "[61]", "1" + "0" * 19]
        ),
        *(
            f'{{"name":{text},"age":61}}'
            for text in ["7", "false", '["Ed"]', '{"first":"Ed"}']
        ),
        '{"name":"Al","age":',
        '{"name":"Al","age":61} trailing',
        '{"name":"Al","age":61}{"name":"Al","age":61}',
        '{"name":"Al","age":61},0]',
        "{'name':'Al','age':61}",
        '[{"name":"Al","age":61}]',
        *["61", '"Al"', "null", "", "  "],
    ],
}

TABLES = {
    "observations": _observations(),
    "supplied_models": _supplied_models(),
    "vector_pairs": _vector_pairs(),
    "embeddings": _embeddings(),
    "purchases": _purchases(),
    "user_profiles": [
        (1, "Ada Lin", "ada@example.com", 30, 1.0, 2.0, True),
        (2, "", None, 41, nan, 0.0, True),
        (3, None, "", -1, None, None, True),
        (4, " Zoë \U0001f33f ", "broken", 130, 1.0, None, True),
        (5, "\U00020bb7" * 3, None, 55, 1.0, 2.0, True),
        (6, "Bo", None, -(2**31), 1.0, 2.0, False),
        (7, "Cy", None, None, None, None, None),
    ],
    "user_actions": [
        *[(1, 1, datetime(2025, 3, 9, 2, 30))] * 4,
        (2, 1, datetime(2025, 3, 9, 2, 59, 59, 999_999)),
        (2, None, datetime(2025, 3, 9, 3)),
        (None, -1, datetime(1969, 12, 31, 23, 30)),
        (4, 2, None),
        (99, None, None),
    ],
    "multivar_lines": build_line_rows(_MEASUREMENT_FILES),
    "pair_lines": build_line_rows(_PAIR_FILES),
    "point_lines": build_line_rows(_point_files()),
    "body_lines": build_line_rows(_BODY_FILES),
    "student_lines": build_line_rows(_STUDENT_FILES),
    "people_lines": build_line_rows(_PEOPLE_FILES, with_file_type=True),
}
